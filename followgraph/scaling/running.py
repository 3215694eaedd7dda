"""Running totals that avoid putting an entire table, or an entire hub key, into a single window partition."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from followgraph import settings
from followgraph.scaling.joins import all_columns_in
from followgraph.sources.scratch import save

Order = Sequence[Column | str]


def _running_totals_by_window(
    rows: DataFrame, keys: list[str], order: Order, totals: dict[str, str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(F.expr(expr)).over(window) for name, expr in totals.items()}
    )


def _running_totals_by_range(
    rows: DataFrame, keys: list[str], order: Order, totals: dict[str, str]
) -> DataFrame:
    """Compute running totals within each range partition, then add the totals of the preceding ranges."""
    n_ranges = settings.shuffle_partitions(rows.sparkSession)
    # Using the input partition id as a tiebreaker lets a long run of equal rows span several ranges.
    with_partition_id = rows.withColumn("_range", spark_partition_id())
    repartitioned = with_partition_id.repartitionByRange(
        n_ranges, *keys, *order, "_range"
    )
    ranged = save(repartitioned.withColumn("_range", spark_partition_id())).rows

    # One row per range, plus one for each hub that starts inside a range.
    sums = ranged.groupBy(*keys, "_range").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items())
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sums.select(
        *keys,
        "_range",
        *(F.sum(name).over(preceding).alias(f"_{name}") for name in totals),
    )

    by_range = ranged.repartitionById(n_ranges, "_range")
    local_totals = _running_totals_by_window(
        by_range, [*keys, "_range"], order, totals
    ).join(broadcast(offsets), [*keys, "_range"])
    return local_totals.selectExpr(
        *rows.columns, *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in totals)
    )


def running_totals(rows: DataFrame, order: Order, **totals: str) -> DataFrame:
    """Add a column for each ``name="SQL expression"`` that sums it over the current and all preceding rows."""
    return _running_totals_by_range(rows, [], order, totals)


def running_total_parts(
    rows: DataFrame, key: str, hubs: list[int], order: Order, **totals: str
) -> list[DataFrame]:
    """Return ``running_totals_per`` as separate DataFrames: non-hub keys, still partitioned by key, then any hubs."""
    is_hub = all_columns_in(hubs, key)
    non_hubs = _running_totals_by_window(rows.filter(~is_hub), [key], order, totals)
    return (
        [non_hubs, _running_totals_by_range(rows.filter(is_hub), [key], order, totals)]
        if hubs
        else [non_hubs]
    )


def running_totals_per(
    rows: DataFrame, key: str, hubs: list[int], order: Order, **totals: str
) -> DataFrame:
    """Compute ``running_totals`` separately for each ``key``. Only the ``hubs`` are range-partitioned."""
    return reduce(
        DataFrame.unionByName, running_total_parts(rows, key, hubs, order, **totals)
    )
