"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with only the ``DOCUMENT_SCHEMA`` columns."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_documents_with_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with the ``DOCUMENT_SCHEMA`` columns, followed by any extra columns."""
    path = f"{data_dir}/documents.parquet"
    base_schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    extra_fields = [
        field
        for field in spark.read.parquet(path).schema
        if field.name.lower() not in base_schema.names
    ]
    return spark.read.schema(StructType([*base_schema, *extra_fields])).parquet(path)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary quality and toxicity labels, which cover a subset of the documents."""
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``(item_id, text)`` test items that must not leak into the corpus. Ids may be numbers or strings."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
