"""Run NumPy kernels inside Spark tasks, on blocks sized independently of the partition."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from followgraph.llm.kernels.arrays import iter_block_slices
from followgraph.llm.kernels.words import byte_sizes

BLOCK_BYTES = 2 << 20


def broadcast_fields[Fields: tuple](
    spark: SparkSession, fields: Fields
) -> Callable[[], Fields]:
    """Broadcast the fields of a bounded-size named tuple and return a getter. The class is serialized with the task."""
    broadcast_var = spark.sparkContext.broadcast(tuple(fields))
    tuple_cls = type(fields)
    return lambda: tuple_cls(*broadcast_var.value)


def iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned column slices with at most ``block_bytes`` of binary data, or a single oversized row."""
    sizes = sum(
        byte_sizes(column)
        for column in columns
        if column.type in (pa.binary(), pa.large_binary())
    )
    for block in iter_block_slices(sizes, block_bytes):
        yield [column[block] for column in columns]


def map_blocks(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of ``columns`` in an Arrow UDF, producing one value per row."""

    def apply_kernel(*batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(*block) for block in iter_blocks(batch, block_bytes)]
        )

    return arrow_udf(apply_kernel, return_type)(*columns)


def sum_over_blocks(
    df: DataFrame,
    kernel: Callable[..., np.ndarray],
    size: int,
    block_bytes: int = BLOCK_BYTES,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``kernel`` returns for the blocks of ``df``.

    Each task computes a partial sum and a shuffle combines them, so only the final vector is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in iter_blocks(batch.columns, block_bytes):
                total += kernel(*block)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, amount double")
    sparse_totals = (
        partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    vector = np.zeros(size)
    vector[sparse_totals["cell"].to_numpy()] = sparse_totals["amount"].to_numpy()
    return vector
