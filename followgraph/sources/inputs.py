"""List input files once and validate that none are silently skipped."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    url_decode,
)

from followgraph.errors import UnsupportedLayoutError
from followgraph.sources import files
from followgraph.sources.stages import require_finished

_WILDCARDS = frozenset("*?[{")

# Matches a folder whose name is not of the form column=value.
_NON_PARTITION_FOLDER_PATTERN = r"(^|/)[^/=]*/"


def _strip_uri_prefix(uri: Column | str, n_folders: int) -> Column:
    """Strip the scheme, the host and up to ``n_folders`` leading folders from a file URI."""
    return regexp_replace(uri, rf"^[^/]*+(?://[^/]*)?+(?:/[^/]*){{0,{n_folders}}}/", "")


def relative_file_name(spark: SparkSession, path: str, uri_col: str) -> Column:
    """Return the file path in ``uri_col``, relative to the last folder of ``path`` before any wildcard."""
    prefix_depth = len(
        list(takewhile(_WILDCARDS.isdisjoint, files.get_path_components(spark, path)))
    )
    # A plus sign is literal in a URI, so escape it to stop url_decode from turning it into a space.
    return url_decode(
        replace(_strip_uri_prefix(uri_col, prefix_depth), lit("+"), lit("%2B"))
    )


def _list_file_uris(scan: DataFrame) -> DataFrame:
    """Return a scan's file URIs as a DataFrame. Unlike ``DataFrame.inputFiles``, this keeps the listing in the JVM."""
    spark = scan.sparkSession
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


class InputFiles:
    """The files at a path, which may be a file, a folder, a glob or a job's stage.

    Spark's default readers silently skip subfolders. This class uses one recursive listing both to read the files and
    to reject subfolders not named ``column=value``. All scans see the same snapshot, even if new files arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        require_finished(spark, path)
        self.file_name = relative_file_name(spark, path, "uri")
        self._scan = spark.read.text(path, recursiveFileLookup=True)
        self.uris = _list_file_uris(self._scan)
        self._unnamed = _strip_uri_prefix(
            "uri", len(files.get_path_components(spark, path))
        )
        if nested := self.uris.filter(
            self._unnamed.rlike(_NON_PARTITION_FOLDER_PATTERN)
        ).first():
            raise UnsupportedLayoutError(
                f"{path} has files in subfolders, such as {nested.uri}. Name them by a glob."
            )

    def lines(self) -> DataFrame:
        """Return ``(uri, line_text)`` for each line. Select ``file_name`` on the result to get the name for reports."""
        return self._scan.selectExpr("_metadata.file_path AS uri", "value AS line_text")

    def are_all_in(self, scan: DataFrame) -> bool:
        """Return whether a default scan of the same path reads every file.

        Spark lists files that sit alongside partition folders, but does not read them.
        """
        depths = self.uris.select(regexp_count(self._unnamed, lit("/")).alias("depth"))
        has_uniform_depth = not any(
            depths.filter(col("depth") != first.depth).take(1)
            for first in depths.take(1)
        )
        return has_uniform_depth and len(scan._jdf.inputFiles()) >= len(
            self._scan._jdf.inputFiles()
        )


def read_parquet_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its partition columns. Raise if Spark would skip any of its files."""
    input_files = InputFiles(spark, path)
    df = spark.read.parquet(path)
    if not input_files.are_all_in(df):
        raise UnsupportedLayoutError(
            f"{path} has files both in and beside its partition folders."
        )
    return df
