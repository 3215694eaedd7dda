"""Queries that run the file-based jobs on crawls archived as tables of text lines.

Each query restores its table as text files in a scratch directory and passes that directory to the job.
"""

from pyspark.sql import DataFrame, SparkSession

from followgraph.functions.records import EDGE_LINES, EDGE_TOKENS
from followgraph.jobs import counting, loading, refreshing
from followgraph.operators import crawls
from followgraph.plans.terms import (
    CSV_RECORDS,
    EVENTS,
    PATH_RECORDS,
    TOKEN_RECORDS,
    build_graph_ctes,
)
from followgraph.sources.scratch import scratch_path
from followgraph.sources.tables import follow_events, read_table
from followgraph.sources.text import good_records, write_lines


def _restore_text_files(
    spark: SparkSession, data_dir: str, table: str, name: str = ""
) -> str:
    input_dir = scratch_path(spark, "input")
    write_lines(read_table(spark, data_dir, table), f"{input_dir}/{name}")
    return input_dir


def _token_folder(spark: SparkSession, data_dir: str) -> str:
    return _restore_text_files(spark, data_dir, "edge_token_lines")


def _csv_folder(spark: SparkSession, data_dir: str) -> str:
    return _restore_text_files(spark, data_dir, "edge_lines", counting.EDGE_FILE)


def two_hop_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all two-hop paths in the token crawl to check whether an exact triangle count is feasible."""
    return counting.count_two_hop_paths(
        spark, _token_folder(spark, data_dir), scratch_path(spark, "output")
    )


TWO_HOP_COUNT_JOB_SQL = f"""
WITH {TOKEN_RECORDS}, {build_graph_ctes("token_records")}
SELECT 'COUNT' AS name, count(*) AS value FROM paths
"""


def capped_two_hop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token crawl's two-hop paths under an id cap as labelled lines, and read them back."""
    output_dir = scratch_path(spark, "output")
    counting.list_capped_paths(spark, _token_folder(spark, data_dir), output_dir)
    return spark.read.text(f"{output_dir}/{counting.PATHS}").toDF("line")


CAPPED_TWO_HOP_JOB_SQL = f"""
WITH {TOKEN_RECORDS}, {build_graph_ctes("token_records", 100000)}
SELECT '2HopPaths' || chr(9) || concat_ws(',', x, y, z) AS line FROM paths
"""


def capped_edge_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the token crawl's edges under an id cap."""
    return counting.count_capped_edges(
        spark, _token_folder(spark, data_dir), scratch_path(spark, "output")
    )


CAPPED_EDGE_COUNT_JOB_SQL = f"""
WITH {TOKEN_RECORDS}, {build_graph_ctes("token_records", 62500)}
SELECT 'COUNT' AS name, count(*) AS value FROM edges
"""


def closed_path_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV crawl's paths under an id cap, then count the closed paths and distinct triangles."""
    return counting.count_closed_paths(
        spark, _csv_folder(spark, data_dir), scratch_path(spark, "output")
    )


CLOSED_PATH_COUNT_JOB_SQL = f"""
WITH {CSV_RECORDS}, {build_graph_ctes("csv_records", 30000)}
SELECT 'TRIANGLE_COUNT' AS name, count(*) AS value FROM closed
UNION ALL SELECT 'DISTINCT_TRIANGLES', count(*) FROM triangles
"""


def triangle_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct triangles in the full CSV crawl in one stage."""
    return counting.count_triangles(
        spark, _csv_folder(spark, data_dir), scratch_path(spark, "output")
    )


TRIANGLE_COUNT_JOB_SQL = f"""
WITH {CSV_RECORDS}, {build_graph_ctes("csv_records")}
SELECT 'DISTINCT_TRIANGLES' AS name, count(*) AS value FROM triangles
"""


def edges_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the one-edge-per-line crawl into a typed table, quarantining malformed lines."""
    edge_file = f"{_csv_folder(spark, data_dir)}/{counting.EDGE_FILE}"
    return loading.load_edge_lines(spark, edge_file, scratch_path(spark, "output"))


EDGES_CSV_SCAN_SQL = (
    f"WITH {CSV_RECORDS}, {build_graph_ctes('csv_records')} SELECT src, dst FROM edges"
)


def edges_token_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the many-edges-per-line crawl into a typed table, quarantining malformed tokens."""
    return loading.load_edge_tokens(
        spark, _token_folder(spark, data_dir), scratch_path(spark, "output")
    )


EDGES_TOKEN_SCAN_SQL = f"WITH {TOKEN_RECORDS}, {build_graph_ctes('token_records')} SELECT src, dst FROM edges"


def paths_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plain and labelled path files from earlier runs, quarantining malformed lines."""
    return loading.load_paths(
        spark,
        _restore_text_files(spark, data_dir, "path_lines"),
        scratch_path(spark, "output"),
    )


PATHS_CSV_SCAN_SQL = f"WITH {PATH_RECORDS} SELECT x, y, z FROM path_records"


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid record count and error counts by type for each file in the token crawl."""
    return crawls.edge_file_validation(read_table(spark, data_dir, "edge_token_lines"))


EDGE_FILE_VALIDATION_SQL = f"""
WITH {TOKEN_RECORDS},
judged AS (SELECT *, src IS NOT NULL AND dst IS NOT NULL AS good, record <> '' AND NOT good AS bad FROM token_records)
SELECT file_name,
    count(*) FILTER (good) AS n_edges,
    count(*) FILTER (src = dst) AS n_self_loops,
    count(*) FILTER (good AND (try_cast(src AS INTEGER) IS NULL OR try_cast(dst AS INTEGER) IS NULL)) AS n_wide,
    count(*) FILTER (bad AND record NOT LIKE '%,%') AS n_no_comma,
    count(*) FILTER (bad AND record LIKE '%,%') AS n_bad_id,
    count(*) FILTER (bad) = 0 AS is_clean
FROM (SELECT DISTINCT file_name FROM edge_token_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges that appear only in the CSV crawl or only in the token crawl."""
    csv_edges = good_records(read_table(spark, data_dir, "edge_lines"), EDGE_LINES)
    token_edges = good_records(
        read_table(spark, data_dir, "edge_token_lines"), EDGE_TOKENS
    )
    return crawls.crawl_diff(csv_edges, token_edges, names=("csv", "tokens"))


CRAWL_DIFF_SQL = f"""
WITH {CSV_RECORDS}, {TOKEN_RECORDS}
SELECT src, dst, min(crawl) AS only_in
FROM (SELECT src, dst, 'csv' AS crawl FROM csv_records UNION SELECT src, dst, 'tokens' FROM token_records)
WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY src, dst HAVING count(*) = 1
"""


def stored_paths_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the path files from earlier runs against the current CSV crawl."""
    edges = good_records(read_table(spark, data_dir, "edge_lines"), EDGE_LINES)
    return crawls.stored_paths_recheck(read_table(spark, data_dir, "path_lines"), edges)


STORED_PATHS_RECHECK_SQL = f"""
WITH {CSV_RECORDS}, {PATH_RECORDS},
checked AS (
    SELECT file_name, x,
        EXISTS (FROM csv_records WHERE src = x AND dst = y)
            AND EXISTS (FROM csv_records WHERE src = y AND dst = z) AS is_intact,
        x <> z AND EXISTS (FROM csv_records WHERE src = z AND dst = x) AS is_closed
    FROM path_records)
SELECT file_name, count(x) AS n_paths, count(*) FILTER (is_intact) AS n_intact, count(*) FILTER (is_closed) AS n_closed
FROM (SELECT DISTINCT file_name FROM path_lines) LEFT JOIN checked USING (file_name)
GROUP BY file_name
"""


def triangle_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge table from the token crawl, and count its paths and triangles after each week's events."""
    input_dir = _token_folder(spark, data_dir)
    events = follow_events(spark, data_dir)
    return refreshing.refresh_triangles(
        spark, input_dir, events, scratch_path(spark, "output")
    )


TRIANGLE_REFRESH_JOB_SQL = f"""
WITH {TOKEN_RECORDS}, {build_graph_ctes("token_records")}, {EVENTS},
dated AS (SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS received_in FROM valid),
weeks AS (SELECT DISTINCT received_in AS week_start FROM dated),
decided AS (
    FROM weeks JOIN dated ON received_in <= week_start
    QUALIFY row_number() OVER (PARTITION BY week_start, src, dst ORDER BY event_time DESC, event_id DESC) = 1),
weekly AS (
    SELECT week_start, src, dst FROM (FROM weeks, simple) FULL JOIN decided USING (week_start, src, dst)
    WHERE kind IS DISTINCT FROM 'unfollow'),
walked AS (
    SELECT a.week_start, count(*) AS n_paths, count(c.src) // 3 AS n_triangles
    FROM weekly a JOIN weekly b ON a.week_start = b.week_start AND a.dst = b.src AND a.src <> b.dst
    LEFT JOIN weekly c ON a.week_start = c.week_start AND c.src = b.dst AND c.dst = a.src GROUP BY ALL)
SELECT week_start, coalesce(n_edges, 0) AS n_edges, coalesce(n_paths, 0) AS n_paths,
    coalesce(n_triangles, 0) AS n_triangles
FROM weeks LEFT JOIN (SELECT week_start, count(*) AS n_edges FROM weekly GROUP BY ALL) USING (week_start)
LEFT JOIN walked USING (week_start)
"""
