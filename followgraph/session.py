"""Create a Spark session with defaults tuned for these jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Lets an iterative job reuse generated code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "followgraph", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Precedence is ``settings``, then spark-submit, then ``DEFAULTS``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    overrides = {"spark.ui.showConsoleProgress": "false"} | (settings or {})
    # The spark-submit configuration can only be read once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides.items()))
    defaults = {key: SparkConf().get(key, value) for key, value in DEFAULTS.items()}
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | overrides)
        .getOrCreate()
    )
