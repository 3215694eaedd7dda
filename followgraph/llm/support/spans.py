"""Merge half-open byte ranges ``[start, stop)`` and remove them from texts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    ifnull,
    length,
    lit,
    sort_array,
    struct,
    zip_with,
)

from followgraph.llm.support.columns import let


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per text, identified by ``key``."""
    window = Window.partitionBy(key).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", ifnull(col("start") > prev_max_stop, lit(True)))
    numbered = flagged.withColumn("run", count_if("opens").over(window))
    merged = numbered.groupBy(key, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy(key).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``data``. The spans must be sorted and disjoint."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(data)))

    def extract_gaps(content: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: content.substr(start + 1, stop - start).cast("string"),
        )

    # array_join only accepts strings. The casts preserve every byte, including invalid UTF-8.
    return array_join(let(data, extract_gaps), "").cast("binary")
