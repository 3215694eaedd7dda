"""Replay a stored table through a streaming job in batches, to backfill the job or rebuild its result."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, unix_micros, xxhash64

from followgraph.sources.scratch import scratch_path
from followgraph.sources.text import write_lines
from followgraph.streaming.inbox import watch_text_files
from followgraph.streaming.job import StreamJob


def split_by_arrival(events: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split an event log into equal ``received_at`` ranges, earliest first. Each row is in exactly one batch."""
    arrival = unix_micros("received_at")
    min_time, max_time = events.agg(F.min(arrival), F.max(arrival)).first()
    if min_time is None:
        return [events]
    bounds = [
        min_time + (max_time + 1 - min_time) * index // n_batches
        for index in range(n_batches + 1)
    ]
    return [
        events.filter(coalesce(arrival, lit(min_time)).between(start, stop - 1))
        for start, stop in pairwise(bounds)
    ]


def split_by_hash(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Hash-partition an unordered table into batches of similar size. Each row is in exactly one batch."""
    batch_index = pmod(xxhash64(*df.columns), n_batches)
    return [df.filter(batch_index == index) for index in range(n_batches)]


def replay(job: StreamJob, batches: list[DataFrame]) -> DataFrame:
    """Append each batch to an input folder as Parquet, run the job after each one, and return the final result."""
    input_path = scratch_path(job.spark, "inbox")
    for batch in batches:
        batch.write.mode("append").parquet(input_path)
        job.run(job.spark.readStream.schema(batch.schema).parquet(input_path))
    return job.result()


def replay_lines(job: StreamJob, batches: list[DataFrame]) -> DataFrame:
    """Like ``replay``, but write each batch's ``line_text`` column as text files."""
    input_path = scratch_path(job.spark, "inbox")
    for batch in batches:
        write_lines(batch, input_path, mode="append")
        job.run(watch_text_files(job.spark, input_path))
    return job.result()
