"""Session settings that control how work is distributed. None of them affects results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.followgraph.broadcastBytes"
TASK_HASH_BYTES = "spark.followgraph.taskHashBytes"
GROUP_ROWS = "spark.followgraph.groupRows"
BUCKET_ROWS = "spark.followgraph.bucketRows"
WAVE_BYTES = "spark.followgraph.waveBytes"
TASK_ROWS = "spark.followgraph.taskRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

MIB = 1 << 20

_MAX_TASKS = 100_000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. In local mode, it defaults to one partition per core."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def max_splits(spark: SparkSession) -> int:
    """Return the maximum number of splits for a hot key: several per task, so that hashing spreads them evenly."""
    return 4 * shuffle_partitions(spark)


def _min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes."""
    sc = spark.sparkContext
    driver_heap = getattr(sc._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return (
        driver_heap
        if is_local(spark)
        else min(driver_heap, sc._jsc.sc().executorMemory() * MIB)
    )


def broadcast_bytes(spark: SparkSession, factor: int = 1) -> int:
    """Return the broadcast hash table size limit: ``factor`` times the setting, capped at 1/8 of the smallest heap.

    The limit is 0 if broadcast joins are disabled.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return min(
        factor * int(spark.conf.get(BROADCAST_BYTES, str(256 * MIB))),
        _min_heap_bytes(spark) // 8,
    )


def task_hash_bytes(spark: SparkSession) -> int:
    """Return the hash table size limit per task. A hash join cannot spill, so larger inputs use a sort-merge join."""
    return int(spark.conf.get(TASK_HASH_BYTES, str(128 * MIB)))


def group_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is never worth splitting."""
    return int(spark.conf.get(GROUP_ROWS, "1024"))


def bucket_rows(spark: SparkSession) -> int:
    """Return the maximum average row count per bucket for a table bucketed by id."""
    return int(spark.conf.get(BUCKET_ROWS, "4000000"))


def wave_bytes(spark: SparkSession) -> int:
    """Return the message volume above which work runs in sequential batches to limit shuffle disk usage."""
    return int(spark.conf.get(WAVE_BYTES, str(2048 * MIB)))


def n_tasks_for(spark: SparkSession, n_rows: float) -> int:
    """Return the task count for sorting or grouping ``n_rows``. It scales with the input to bound memory per task."""
    required_tasks = 1 + int(n_rows // int(spark.conf.get(TASK_ROWS, "1000000")))
    return max(shuffle_partitions(spark), min(required_tasks, _MAX_TASKS))
