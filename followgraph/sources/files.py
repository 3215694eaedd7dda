"""File system helpers for any URI that Spark can read: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_path_components(spark: SparkSession, path: str) -> list[str]:
    """Resolve a possibly relative path and return its components, starting from the file system root."""
    fs, hadoop_path = _locate(spark, path)
    return [
        component
        for component in fs.makeQualified(hadoop_path).toUri().getPath().split("/")
        if component
    ]


def _list_matching_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path,
        getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern),
    )


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    return [
        status.getPath().getName()
        for status in _list_matching_statuses(spark, folder, pattern)
    ]


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the names that ``list_names`` would return, without fetching them from the JVM."""
    return len(_list_matching_statuses(spark, folder, pattern))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system. The target must not exist."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


class OwnedFolder:
    """A folder created by this process. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _locate(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the folder immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application ends."""
        self._system.deleteOnExit(self._location)
