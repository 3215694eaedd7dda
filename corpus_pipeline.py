"""Pipeline that turns raw documents into balanced training shards.

    spark-submit --py-files followgraph.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the materialized output of the previous one, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves the input columns, including any extra ones, and empty input produces
empty output. See each stage's docstring for how it handles nulls, very long texts, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from followgraph.llm import tables
from followgraph.llm.decontamination import drop_contaminated
from followgraph.llm.mixing import mix_sources, build_tempered_mixture
from followgraph.llm.near_duplicates import drop_near_duplicates
from followgraph.llm.quality import ResampleConfig, fit_log_ratios
from followgraph.llm.queries import N_SHARDS
from followgraph.llm.sharding import shard_in_stored_order, write_shards
from followgraph.session import get_session
from followgraph.sources.scratch import scratch_path, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target distribution.

    Null and blank texts are dropped. Very long texts are scored in full, with no advantage from length. All rows tied
    at the cutoff are kept, so duplicates are kept or dropped together. If there are no high-quality labels, only null
    and blank texts are dropped.
    """
    return ResampleConfig(
        docs,
        fit_log_ratios(docs, tables.read_labels(spark, sf_dir).filter("quality = 1")),
    ).kept()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster linked by five-word shingle similarity >= 0.8.

    Duplicate rows are kept once, null ids sort last, and ties on id are broken by text digest. All null and blank
    texts are kept, and very long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept, and very long texts are searched in full. Documents exactly at the threshold are
    dropped, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources evenly by their square-root weights into a sequence the same length as the input.

    Large sources are downsampled and small ones upsampled. Null is treated as a separate source. Every row, including
    duplicates, counts as one document regardless of text length. Ties on scheduling deadline are broken by source,
    and ties on id by text.
    """
    return mix_sources(docs, build_tempered_mixture(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, splitting in stored order so every shard preserves the source mixture.

    Every row, including duplicates, gets its own slot, and the ordering has no ties. Null texts are treated as empty,
    and very long texts are never split. Existing columns with the same names are overwritten.
    """
    return shard_in_stored_order(docs, N_SHARDS)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = tables.read_documents_with_all_columns(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into balanced training shards."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(get_session("corpus-pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
