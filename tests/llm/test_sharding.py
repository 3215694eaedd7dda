from collections import Counter, defaultdict

import pytest

from followgraph.llm import sharding
from followgraph.llm.sharding import (
    assign_shards,
    shard_in_stored_order,
    stored_order,
    write_shards,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_row_counts,
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import final_plan


def _validate_and_get_shard_sizes(sharded_df, rows):
    """Assert that all rows are assigned, slots are contiguous and duplicates share a shard; return bytes per shard."""
    assigned_rows = sharded_df.select(
        "doc_id", "text", "source", "size", "shard", "slot"
    ).collect()
    assert Counter(row[:3] for row in assigned_rows) == Counter(rows)
    n_bytes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        assert row.size == len((row.text or "").encode()) + 16
        n_bytes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return [n_bytes[shard] for shard in range(len(n_bytes))]


def test_contiguous_sharding_minimizes_largest_shard(large, monkeypatch):
    monkeypatch.setattr(sharding, "_GROUPS_PER_PAGE", 4)
    rows = make_doc_rows(
        generate_text(i % 70, 1 + (i % 70) ** 2 % 90) for i in range(90)
    )
    group_sizes = Counter()
    for _, text, _ in rows:
        group_sizes[text] += len(text.encode()) + 16
    n_bytes = _validate_and_get_shard_sizes(
        assign_shards(create_corpus_df(large, rows), 7), rows
    )
    assert len(n_bytes) == 7 and max(n_bytes) == brute_force.min_largest_partition_size(
        list(group_sizes.values()), 7
    )


def test_oversized_group_gets_own_shard_and_equal_groups_fill_the_rest(small):
    rows = make_doc_rows(
        [
            *(f"{i:04}" for i in range(10)),
            *["copy"] * 300,
            *(f"{i:04}" for i in range(10, 30)),
        ]
    )
    assert _validate_and_get_shard_sizes(
        assign_shards(create_corpus_df(small, rows), 7), rows
    ) == [100, 100, 6000, 100, 100, 100, 100]


def test_edge_case_rows_round_trip_with_more_shards_than_groups(small, tmp_path):
    sharded_df = assign_shards(create_corpus_df(small, make_edge_case_rows()), 40)
    assert len(_validate_and_get_shard_sizes(sharded_df, make_edge_case_rows())) == len(
        {text or "" for _, text, _ in make_edge_case_rows()}
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert _validate_and_get_shard_sizes(
        small.read.parquet(str(tmp_path / "shards")), make_edge_case_rows()
    )


def test_write_preserves_column_that_collides_with_partition_column(small, tmp_path):
    sharded_df = small.range(5).selectExpr(
        "0 AS shard", "id AS slot", "concat('crawl-', id) AS File"
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    written_df = small.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written_df, "File", "file_") == {
        (f"crawl-{slot}", slot // 2): 1 for slot in range(5)
    }


def test_assign_shards_supports_stored_order(small, tmp_path):
    docs_df = create_corpus_df(
        small, make_doc_rows(generate_text(i, i) for i in range(1, 60))
    )
    docs_df.orderBy("text").repartitionByRange(4, "text").sortWithinPartitions(
        "text"
    ).write.parquet(str(tmp_path / "t"))
    sharded_df = assign_shards(
        small.read.parquet(str(tmp_path / "t")), 3, stored_order()
    ).orderBy("shard", "slot")
    texts = [row.text.encode() for row in sharded_df.collect()]
    assert texts == sorted(texts)


@pytest.mark.parametrize("session", ["small", "large"])
def test_stored_order_sharding_with_duplicates_is_ordered_and_optimal(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    texts = [generate_text(i % 9, i % 9 * 7) for i in range(60)]
    docs_df = (
        create_corpus_df(spark, make_doc_rows(texts))
        .repartitionByRange(12, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    docs_df.write.parquet(str(tmp_path / "t"))
    sharded_df = shard_in_stored_order(spark.read.parquet(str(tmp_path / "t")), 5)
    pdf = (
        sharded_df.select("doc_id", "size", "shard", "slot")
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert (
        pdf.doc_id.tolist() == list(range(60))
        and (pdf.slot == pdf.groupby("shard").cumcount()).all()
    )
    assert pdf.groupby("shard")[
        "size"
    ].sum().max() == brute_force.min_largest_partition_size(pdf["size"].tolist(), 5)
    assert session == "large" or "ShuffleQueryStage" not in final_plan(sharded_df)


def test_empty_input_returns_no_rows_and_zero_shards_raises(small):
    assert not collect_row_counts(
        assign_shards(create_corpus_df(small, []), 40), "shard"
    )
    with pytest.raises(ValueError):
        assign_shards(create_corpus_df(small, []), 0)
