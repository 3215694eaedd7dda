"""Send sketches along directed edges in compressed batches ("parcels").

Spark's shuffle compression is ineffective on sketches. Accounts are therefore partitioned into blocks, and the messages
from one block to another are shuffled as a single compressed row. The encoding is lossless.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, spark_partition_id

from followgraph import settings
from followgraph.scaling.joins import SALT, Joins
from followgraph.sources.scratch import Saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK = "_block"
_MESSAGES_SCHEMA = "struct<vertex: array<bigint>, sketch: array<binary>>"

# Must be disabled, or Spark reshuffles tables already co-partitioned by block when joining them on block and account.
_REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

# Each task sorts its outgoing sketches, so its target row count is reduced by this factor compared with narrow rows.
_ROW_WEIGHT = 3
_PACK_BATCH_BYTES = 64 * settings.MIB
_N_LOTS = 32
_TRIES_PER_LABEL = 32


def _split_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split values into one array per byte position. These byte planes compress best separately."""
    return list(
        np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    )


def _merge_byte_planes(planes: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.stack(planes, axis=1).view(dtype).ravel()


def pack(messages: pa.RecordBatch) -> list[bytes]:
    """Compress ``(vertex, sketch)`` rows. Sketches must consist of whole 32-bit words and be sorted by length.

    The longest sketches are treated as dense arrays of small counters, and the rest as sparse arrays of hashes.
    """
    sketches = messages["sketch"]
    offsets = np.frombuffer(
        sketches.buffers()[1], np.int32, len(sketches) + 1, 4 * sketches.offset
    )
    data = np.frombuffer(sketches.buffers()[2], np.uint8)
    lengths = np.diff(offsets)
    dense_start = offsets[np.searchsorted(lengths, lengths[-1])]
    words = data[offsets[0] : dense_start].view(np.uint32)
    deltas = np.diff(messages["vertex"].to_numpy(), prepend=0)
    parts = [
        *_split_byte_planes(deltas),
        *_split_byte_planes(words[words != 0]),
        lengths,
        np.packbits(words != 0),
    ]
    parts.append(data[dense_start : offsets[-1]])
    return [
        part.nbytes.to_bytes(4) + pa.compress(part, "zstd", asbytes=True)
        for part in parts
    ]


def unpack(payload: list[bytes]) -> pa.RecordBatch:
    """Decompress the output of ``pack`` into the original rows."""
    parts = [
        np.frombuffer(
            pa.decompress(part[4:], int.from_bytes(part[:4]), "zstd"), np.uint8
        )
        for part in payload
    ]
    lengths, nonzero_mask, dense_bytes = parts[12:]
    offsets = np.append(0, np.cumsum(lengths.view(np.int32))).astype(np.int32)
    words = np.zeros((offsets[-1] - len(dense_bytes)) // 4, np.uint32)
    words[np.unpackbits(nonzero_mask, count=len(words)).view(bool)] = (
        _merge_byte_planes(parts[8:12], np.uint32)
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.append(words.view(np.uint8), dense_bytes)),
    ]
    sketches = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(
        {
            "vertex": np.cumsum(_merge_byte_planes(parts[:8], np.int64)),
            "sketch": sketches,
        }
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _PACK_BATCH_BYTES:
            combined = pa.concat_batches(buffered)
            buffered = []
            n_bytes = 0
            yield combined
    if n_bytes:
        yield pa.concat_batches(buffered)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        sketches = batch["sketch"].cast(pa.binary())
        blocks = batch[_BLOCK].to_numpy()
        lengths = np.diff(
            np.frombuffer(sketches.buffers()[1], np.int32, len(sketches) + 1)
        )
        messages = pa.record_batch({"vertex": batch["vertex"], "sketch": sketches})
        order = np.lexsort((batch["vertex"].to_numpy(), lengths, blocks))
        target_blocks, starts = np.unique(blocks[order], return_index=True)
        parcels = [
            pack(messages.take(order[start:end]))
            for start, end in pairwise([*starts, len(order)])
        ]
        yield pa.record_batch(
            {_BLOCK: target_blocks, "parcel": pa.array(parcels, pa.list_(pa.binary()))}
        )


def _unpack_to_arrays(parcels: pa.Array) -> dict:
    messages = pa.concat_batches([unpack(payload) for payload in parcels.to_pylist()])
    return {
        name: messages[name].to_numpy(zero_copy_only=False)
        for name in messages.column_names
    }


def _labels(spark: SparkSession, n_tasks: int) -> list[int]:
    """Return block labels that each hash to a different one of ``n_tasks`` shuffle partitions."""
    candidates = spark.range(_TRIES_PER_LABEL * n_tasks, numPartitions=1).selectExpr(
        "int(id) AS label"
    )
    min_labels = candidates.groupBy(pmod(F.hash("label"), lit(n_tasks))).agg(
        expr("min(label) AS label")
    )
    return sorted(row.label for row in min_labels.collect())


class Blocks:
    """Partition ``arcs`` into blocks of bounded size, one per task. Evaluate results inside a ``with`` statement.

    Edges are partitioned by source. A hub's edges are salted across several blocks, each with a copy of its sketch.
    Accounts stay in their blocks, so a step shuffles only the compressed messages. Each step doubles the size of the
    query plan, so chain only a few.
    """

    def __init__(self, arcs: Saved, accounts: Saved):
        self._spark = arcs.rows.sparkSession
        self._joins = Joins.over(arcs, "src")
        self._n_tasks = settings.n_tasks_for(
            self._spark, _ROW_WEIGHT * (arcs.n_rows + accounts.n_rows)
        )
        self._labels = _labels(self._spark, self._n_tasks)
        salted = self._joins.salted(arcs.rows, "src") if self._joins.hubs else arcs.rows
        self._arcs = self._dealt(self._located(salted, "src"))
        self._accounts = self._dealt(self._addressed(accounts.rows))

    def __enter__(self) -> "Blocks":
        self._setting = self._spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS)
        self._spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS, "false")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS, self._setting)

    def _block_of(self, account_col: str, salt: str = "0") -> Column:
        index_sql = f"(shiftrightunsigned(xxhash64({account_col}), 2) + {salt}) % {len(self._labels)}"
        return expr(f"array({', '.join(map(str, self._labels))})[int({index_sql})]")

    def _located(self, df: DataFrame, account_col: str) -> DataFrame:
        return df.withColumn(
            _BLOCK, self._block_of(account_col, SALT if SALT in df.columns else "0")
        ).drop(SALT)

    def _addressed(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every block that contains its ``vertex``."""
        if self._joins.hubs:
            df = self._joins.replicated(df, "vertex").filter(
                col(SALT) < len(self._labels)
            )
        return self._located(df, "vertex")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_tasks, _BLOCK)

    def start(self, *agg_exprs: Column) -> DataFrame:
        """Initialize each ``vertex`` in each of its blocks by evaluating ``agg_exprs`` over that account alone."""
        return self._accounts.groupBy(_BLOCK, "vertex").agg(*agg_exprs)

    def spread(self, accounts: DataFrame, merge_agg: Column) -> DataFrame:
        """Add a ``received`` column to the accounts from ``start``: ``merge_agg`` over their senders' ``sketch``.

        It is null for accounts with no sender. ``merge_agg`` runs in the source blocks and again in the target block.
        """
        senders = accounts.selectExpr(_BLOCK, "vertex AS src", "sketch")
        sent = self._arcs.join(senders.hint("merge"), [_BLOCK, "src"])
        messages = (
            sent.groupBy(_BLOCK, col("dst").alias("vertex"))
            .agg(merge_agg.alias("sketch"))
            .drop(_BLOCK)
        )
        packed = self._addressed(messages).mapInArrow(
            _pack_batches, f"{_BLOCK} int, parcel array<binary>"
        )
        # Unpack in an aggregate UDF. After a row-mapping function, Spark would lose track of the block partitioning.
        grouped = self._dealt(
            packed.withColumn("lot", spark_partition_id() % _N_LOTS)
        ).groupBy(_BLOCK, "lot")
        decoded = grouped.agg(
            arrow_udf(_unpack_to_arrays, _MESSAGES_SCHEMA)("parcel").alias("messages")
        )
        inbound = decoded.selectExpr(
            _BLOCK,
            "inline(arrays_zip(messages.vertex, messages.sketch)) AS (vertex, sketch)",
        )
        received = inbound.groupBy(_BLOCK, "vertex").agg(merge_agg.alias("received"))
        return accounts.join(received.hint("merge"), [_BLOCK, "vertex"], "left")

    def finish(self, accounts: DataFrame) -> DataFrame:
        """Return one row per account, dropping hub replicas and the block column."""
        return accounts.filter(col(_BLOCK) == self._block_of("vertex")).drop(_BLOCK)
