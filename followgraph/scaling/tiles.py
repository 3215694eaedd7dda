"""A many-to-many join that distributes the output of skewed keys evenly across tasks.

A join key with 100,000 rows on each side is small as input, so adaptive query execution leaves it in one task,
where it produces ten billion rows. This module splits each side into strips by salting. Each pair of strips is a
tile that can be joined in any task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from followgraph import settings
from followgraph.scaling.joins import Joins, row_bytes, deterministic_salt

# Limits the broadcast list of keys to split. Keys outside the 20,000 largest are joined without splitting.
_MAX_TILED_KEYS = 20_000


def _compute_split_counts(
    left: DataFrame, right: DataFrame, keys: list[str], weights: tuple[str, str]
) -> DataFrame:
    rows_per_split = settings.group_rows(left.sparkSession)
    max_splits = settings.max_splits(left.sparkSession)
    left_weights = left.selectExpr(*keys, f"{weights[0]} AS n_left", "0 AS n_right")
    right_weights = right.selectExpr(*keys, "0 AS n_left", f"{weights[1]} AS n_right")
    return (
        left_weights.union(right_weights)
        .groupBy(*keys)
        .agg(
            expr("greatest(sum(n_left), 1D) AS n_left"),
            expr("greatest(sum(n_right), 1D) AS n_right"),
        )
        .filter(f"greatest(n_left, n_right) > {rows_per_split}")
        .orderBy(expr("n_left * n_right").desc(), *keys)
        .limit(_MAX_TILED_KEYS)
        .selectExpr(
            *keys,
            f"int(least(ceil(n_left / {rows_per_split}), {max_splits})) AS _left_strips",
            f"int(least(ceil(n_right / {rows_per_split}), {max_splits})) AS _right_strips",
        )
    )


def _partition_into_tiles(
    df: DataFrame,
    split_counts: DataFrame,
    keys: list[str],
    side: str,
    other_side: str,
    n_tasks: int,
) -> DataFrame:
    with_counts = df.join(broadcast(split_counts), keys, "left").fillna(
        1, ["_left_strips", "_right_strips"]
    )
    salted = with_counts.withColumn(side, deterministic_salt(df, col(f"{side}_strips")))
    tiled = salted.selectExpr(
        *df.columns,
        side,
        f"explode(sequence(0, {other_side}_strips - 1)) AS {other_side}",
    )
    # A fixed partition count stops adaptive query execution from coalescing tiles because their input is small.
    return tiled.repartition(n_tasks, *keys, "_left", "_right")


def _sort_tiles(tiles: DataFrame, tile_keys: list[str]) -> DataFrame:
    """Sort within partitions by the join keys, then by the remaining columns."""
    ordered = tiles.sortWithinPartitions(
        *tile_keys, *(name for name in tiles.columns if name not in tile_keys)
    )
    # The optimizer removes a sort below a join unless a nondeterministic step, like this no-op filter, separates them.
    return ordered.filter(spark_partition_id() >= 0)


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    joins: Joins,
    n_right: int,
    *,
    spread_by: Sequence[str] = (),
    weights: tuple[str, str] = ("1", "1"),
    n_tasks: int | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Inner join two tables that may both have many rows per join key.

    ``n_right`` is an upper bound on the row count of ``right``. If ``right`` can be broadcast, tiling is skipped and
    ``left`` is repartitioned by any ``spread_by`` columns, unless a single id is too skewed, so that a later grouping
    on them needs no shuffle. ``weights`` names a column on each side with the number of rows that each row represents.
    ``n_tasks`` is the join's parallelism and defaults to the shuffle partition count. If ``ordered`` is set, each tile
    emits its rows sorted by value, which improves compression.
    """
    n_tasks = n_tasks or settings.shuffle_partitions(left.sparkSession)
    if joins.fits(n_right * row_bytes(right)):
        if spread_by:
            partition_cols = (
                spread_by
                if spread_by == left.columns or not joins.is_lopsided
                else left.columns
            )
            left = left.repartition(n_tasks, *partition_cols)
        return left.join(broadcast(right), keys)
    split_counts = _compute_split_counts(left, right, keys, weights)
    left_tiles = _partition_into_tiles(
        left, split_counts, keys, "_left", "_right", n_tasks
    )
    right_tiles = _partition_into_tiles(
        right, split_counts, keys, "_right", "_left", n_tasks
    )
    tile_keys = [*keys, "_left", "_right"]
    if ordered:
        left_tiles = _sort_tiles(left_tiles, tile_keys)
        right_tiles = _sort_tiles(right_tiles, tile_keys)
    # Tiling replicates rows by an unknown factor, so use a sort-merge join, which can spill to disk.
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop("_left", "_right")
