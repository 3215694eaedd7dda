import sys
from collections import Counter
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from followgraph.llm import tables
from followgraph.llm.support import lookups
from tests.llm.made_up import (
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words,
)

LEAKED_BENCHMARK_TEXT = generate_text("test item", 30)
CLEAN_ROWS = [
    (at, generate_text(at, 150), "web" if at % 4 else "books") for at in range(400)
]

# Junk, copies and a leaked test item, all planted in the source that mixing keeps whole.
INJECTED_TEXTS = [
    *(" | ".join(words(seed, 150)) for seed in range(500, 540)),
    *(CLEAN_ROWS[at][1] for at in range(10)),
    *(apply_random_edits(CLEAN_ROWS[at][1], at, 1) for at in range(10, 20)),
    f"{generate_text(600)} {LEAKED_BENCHMARK_TEXT} {generate_text(601)}",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = CLEAN_ROWS + [
        (1000 + at, text, "books") for at, text in enumerate(INJECTED_TEXTS)
    ]
    documents = [
        dict(doc_id=at, text=text, lang="en", source=source, n_chars=len(text))
        for at, text, source in rows
    ]
    marks = pa.array([1] * 200, pa.int32())
    urls = [[f"https://site.example/{at}" for at, _, _ in rows]]
    pq.write_table(
        pa.Table.from_pylist(documents).append_column("url", urls),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(200), "quality": marks}), folder / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [LEAKED_BENCHMARK_TEXT]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_every_stage_takes_effect_although_shuffle_output_is_lost_after_each_step(
    small, folder, monkeypatch
):
    environment = small.sparkContext._jsc.env()
    save = lookups.save

    def save_and_lose(*arguments, **measures):
        saved = save(*arguments, **measures)
        environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
        return saved

    monkeypatch.setattr(lookups, "save", save_and_lose)
    result = corpus_pipeline.run(small, folder)
    stream = result.orderBy("shard", "slot").collect()
    assert result.columns == [
        *tables.read_documents(small, folder).columns,
        "url",
        "size",
        "shard",
        "slot",
    ]
    copies = Counter((row.doc_id, row.text, row.source) for row in stream)
    assert copies.keys() <= set(CLEAN_ROWS) and all(
        row.url == f"https://site.example/{row.doc_id}" for row in stream
    )
    assert Counter((row[2], n) for row, n in copies.items()) == {
        ("books", 1): 54,
        ("books", 2): 46,
        ("web", 1): 254,
    }
    assert {row.shard for row in stream} == set(range(40))
    for length in range(len(stream)):
        assert (
            abs(
                sum(row.source == "books" for row in stream[:length])
                - length / (1 + sqrt(3))
            )
            < 1
        )


def test_the_command_takes_an_empty_corpus(small, folder, tmp_path, monkeypatch):
    for name in "documents", "labels", "benchmark":
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    monkeypatch.setattr(
        sys, "argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "shards")]
    )
    corpus_pipeline.main()
    assert [path.name for path in tmp_path.glob("shards/[!.]*")] == ["_SUCCESS"]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_a_stage_passes_on_rows_and_columns_unchanged(small, folder, rows, name, stage):
    docs = create_corpus_df(small, rows)
    result = stage(small, docs, folder)
    kept = Counter(row[:3] for row in result.collect())
    n_dropped = {
        "quality": 4,
        "near_duplicates": 3,
        "decontamination": 0,
        "mixing": 1,
        "sharding": 0,
    }[name]
    assert kept.keys() <= set(rows) and (kept & Counter(rows)).total() == max(
        len(rows) - n_dropped, 0
    )
    assert kept.total() == len(rows) if name == "mixing" else kept <= Counter(rows)
    assert name == "sharding" or result.columns == docs.columns
