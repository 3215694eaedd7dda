"""Manage a job's output directory: quarantined records, stage outputs and metrics."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, greatest, when

from followgraph.errors import BadRecordsError, OutputExistsError
from followgraph.functions.records import RecordFormat
from followgraph.scaling.copies import expand_copies
from followgraph.sources import files
from followgraph.sources.inputs import InputFiles
from followgraph.sources.parts import SUCCESS_MARKER, fingerprint
from followgraph.sources.scratch import save
from followgraph.sources.stages import Stage
from followgraph.sources.tables import literal_table
from followgraph.sources.text import parse

QUARANTINE = "Quarantine"
FINAL_RESULT = "FinalResult"

log = logging.getLogger(__name__)


def print_metric(name: str, value: object) -> None:
    """Print a metric as a ``NAME:value`` line."""
    print(f"{name}:{value}", flush=True)


@dataclass(frozen=True)
class LoadedRecords:
    """The valid records of an input, with a deterministic content fingerprint as ``key``."""

    rows: DataFrame
    key: str


def read_records(
    spark: SparkSession, path: str, record_format: RecordFormat, cap: int | None = None
) -> DataFrame:
    """Parse text into valid records with ids below ``cap``, and bad records with their ``file_name`` and ``record``."""
    input_files = InputFiles(spark, path)
    fields = record_format.fields
    parsed = parse(input_files.lines(), record_format).withColumn(
        "is_good", record_format.is_good()
    )
    is_bad = ~col("is_good")
    if cap is not None:
        parsed = parsed.filter(is_bad | (greatest(*fields) < cap))
    error_cols = when(is_bad, input_files.file_name).alias("file_name"), when(
        is_bad, col("record")
    ).alias("record")
    return parsed.select("is_good", *fields, *error_cols)


def _measures(fields: Sequence[str]) -> dict[str, Column]:
    return {
        "n_bad": expr("count_if(NOT is_good)"),
        "key": fingerprint(*fields, "record"),
    }


class JobOutput:
    """A job's output directory. Stage subdirectories are ignored until complete, so failed jobs are safe to rerun."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir

    def stage(self, name: str) -> Stage:
        """Return the stage for the named subdirectory."""
        return Stage(self._spark, self._folder, name)

    def refuse_if_finished(self) -> "JobOutput":
        """Raise ``OutputExistsError`` if the directory already contains a completed run."""
        if files.exists(self._spark, f"{self._folder}/{SUCCESS_MARKER}"):
            raise OutputExistsError(f"{self._folder} already holds a finished run.")
        return self

    def _quarantine(
        self, path: str, records: DataFrame, metrics: dict, strict: bool
    ) -> None:
        """Quarantine bad records. In ``strict`` mode, raise only after writing them so they can be inspected."""
        bad_records = records.filter("NOT is_good").select("file_name", "record")
        quarantine_dir = self.stage(QUARANTINE).publish(
            metrics["key"], lambda: bad_records
        )
        if metrics["n_bad"]:
            message = (
                f"{path} holds {metrics['n_bad']} bad records; see {quarantine_dir}"
            )
            if strict:
                raise BadRecordsError(message)
            log.warning(message)

    def tally(
        self, path: str, records: DataFrame, agg_expr: Column, strict: bool
    ) -> int | str:
        """Compute an aggregate over the ``read_records`` output for ``path`` and quarantine bad records in one pass.

        The records may be pre-aggregated if a ``copies`` column gives the number of bad records each row represents.
        """
        observation = Observation()
        bad_records = records.observe(observation, agg_expr.alias("total")).filter(
            "NOT is_good"
        )
        saved = save(
            (
                expand_copies(bad_records)
                if "copies" in bad_records.columns
                else bad_records
            ),
            **_measures(["file_name"]),
        )
        self._quarantine(path, saved.rows, saved.measures, strict)
        saved.discard()
        return observation.get["total"]

    @contextmanager
    def screen(
        self, path: str, record_format: RecordFormat, strict: bool
    ) -> Iterator[LoadedRecords]:
        """Parse the text at ``path``, quarantine bad records and yield the valid ones for the caller to write.

        Records are cached until the context exits, so the text is parsed only once unless an executor is lost.
        """
        records = read_records(self._spark, path, record_format).persist()
        fields = record_format.fields
        try:
            key = self.tally(path, records, fingerprint(*fields, "record"), strict)
            yield LoadedRecords(records.filter("is_good").select(*fields), key)
        finally:
            records.unpersist()

    def load(
        self,
        path: str,
        record_format: RecordFormat,
        strict: bool,
        cap: int | None = None,
    ) -> LoadedRecords:
        """Like ``screen``, but materialize the records with ids below ``cap`` in scratch storage for repeated reads."""
        saved = save(
            read_records(self._spark, path, record_format, cap),
            **_measures(record_format.fields),
        )
        self._quarantine(path, saved.rows, saved.measures, strict)
        return LoadedRecords(
            saved.rows.filter("is_good").select(*record_format.fields),
            saved.measures["key"],
        )

    def finish(self, **metrics: int) -> DataFrame:
        """Save and print metrics as ``NAME:value`` lines, write the success marker and return ``(name, value)`` rows."""
        metrics_df = literal_table(
            self._spark, metrics.items(), "name string, value bigint"
        )
        key = "-".join(f"{name}-{value}" for name, value in metrics.items())
        self.stage(FINAL_RESULT).publish(
            key, lambda: metrics_df.select(concat_ws(":", "name", "value")), "text"
        )
        for name, value in metrics.items():
            print_metric(name, value)
        files.touch(self._spark, f"{self._folder}/{SUCCESS_MARKER}")
        return metrics_df
