"""Count paths and triangles in follower graphs. Results are printed as NAME:value lines."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import get_args

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from followgraph.errors import FollowGraphError
from followgraph.jobs import analyses, counting, loading
from followgraph.jobs.merging import merge_deliveries
from followgraph.jobs.output import print_metric
from followgraph.jobs.refreshing import refresh_triangles
from followgraph.jobs.tables import open_table
from followgraph.operators.crawls import edge_file_validation, stored_paths_recheck
from followgraph.operators.history import edges_as_of
from followgraph.operators.paths import open_paths, two_hop_paths
from followgraph.plans import catalog
from followgraph.scaling.joins import Strategy
from followgraph.session import get_session
from followgraph.sources.tables import EDGE_SCHEMA, EVENT_SCHEMA
from followgraph.sources.text import read_edges, read_lines, write_paths
from followgraph.streaming.chains import TwoHopChains
from followgraph.streaming.follower_counts import FollowerCounts
from followgraph.streaming.hourly_follows import HourlyFollows
from followgraph.streaming.inbox import watch_parquet_files, watch_text_files
from followgraph.streaming.ingest import EdgeIngest
from followgraph.streaming.job import StreamJob
from followgraph.streaming.path_totals import PathTotals
from followgraph.streaming.triangle_alerts import TriangleAlerts
from followgraph.streaming.triangle_estimate import TriangleEstimate

log = logging.getLogger(__name__)


def _parse_cap(text: str) -> int | None:
    return None if text == "none" else int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


ARGUMENTS = {
    "input_dir": {"help": "the folder with the input files"},
    "input_path": {"help": "a text file, a folder of them, or a glob"},
    "output_dir": {"help": "the folder for results"},
    "data_dir": {"help": "the folder with the tables, as <table>.parquet"},
    "edges": {"help": "a Parquet table with src and dst"},
    "edge_file": {"help": "a text file with one edge per line"},
    "events": {"help": "a Parquet table of follow events"},
    "history": {"help": "the History table that the history command writes"},
    "instant": {
        "type": _parse_timestamp,
        "help": "such as 2025-03-10T12:00, in UTC unless it names an offset",
    },
    "deliveries": {"nargs": "+", "help": "Parquet tables of follow events"},
    "name": {
        "choices": sorted(catalog()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--cap": {
        "type": _parse_cap,
        "help": "keep only edges with both ids below this; 'none' keeps all",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad records instead of only quarantining them",
    },
    "--strategy": {
        "choices": get_args(Strategy),
        "help": "how to join; it never changes the result",
    },
    "--caps": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "the id caps to choose from",
    },
    "--max-paths": {
        "type": int,
        "required": True,
        "help": "the most two-hop paths that a run may have",
    },
    "--n-slices": {"type": int, "help": "the number of separately saved slices"},
    "--capacity": {"type": int, "help": "the most edges to keep in the sample"},
    "--max-disorder": {
        "type": _parse_days,
        "metavar": "DAYS",
        "help": "forget follows after this long; by default never",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}


def _print_first_row(df: DataFrame) -> None:
    for row in df.take(1):
        for name, value in row.asDict().items():
            print_metric(name.upper(), value)


def _run_budgeted_count(
    spark: SparkSession, edges: str, caps: list[int], max_paths: int
) -> None:
    """Count triangles using the largest id cap that fits the path budget."""
    _print_first_row(
        analyses.count_within_budget(open_table(spark, edges), caps, max_paths)
    )


def _run_sliced_count(spark: SparkSession, edges: str, **options) -> None:
    """Count all triangles in checkpointed slices. Rerun to resume after an interruption."""
    slices = analyses.count_triangles_in_slices(open_table(spark, edges), **options)
    _print_first_row(slices.selectExpr("sum(n_triangles) AS distinct_triangles"))


def _run_renumber(spark: SparkSession, edges: str, output_dir: str) -> None:
    """Rewrite an edge table with dense vertex ids assigned in descending degree order."""
    analyses.renumber_graph(open_table(spark, edges), output_dir)


def _run_validate(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Write a CSV report on the valid and malformed records in each edge file."""
    edge_file_validation(read_lines(spark, input_path, every_file=True)).write.csv(
        output_dir, header=True
    )


def _run_write_paths(spark: SparkSession, edges: str, output_dir: str) -> None:
    """Write an edge table's two-hop paths as x,y,z lines, excluding paths that return to the start vertex."""
    write_paths(open_paths(two_hop_paths(open_table(spark, edges))), output_dir)


def _run_recheck(
    spark: SparkSession, input_path: str, edge_file: str, output_dir: str
) -> None:
    """Write a CSV report on how many paths in each path file still exist and how many are closed."""
    edges = read_edges(spark, edge_file, on_error="drop")
    stored_paths_recheck(
        read_lines(spark, input_path, every_file=True), edges
    ).write.csv(output_dir, header=True)


def _run_merge(
    spark: SparkSession, edges: str, output_dir: str, deliveries: list[str]
) -> None:
    """Merge batches of follow events into an edge table."""
    merge_deliveries(
        open_table(spark, edges),
        (open_table(spark, path) for path in deliveries),
        output_dir,
    )


def _run_refresh(
    spark: SparkSession, input_dir: str, events: str, output_dir: str
) -> None:
    """Build an edge table from edge files and count its triangles after each week of events."""
    refresh_triangles(spark, input_dir, open_table(spark, events), output_dir)


def _run_history(spark: SparkSession, edges: str, events: str, output_dir: str) -> None:
    """Write the validity intervals of each edge."""
    analyses.write_history(
        open_table(spark, edges), open_table(spark, events), output_dir
    )


def _run_edges_as_of(
    spark: SparkSession, history: str, instant: datetime, output_dir: str
) -> None:
    """Write a snapshot of the edges as of a timestamp."""
    edges_as_of(open_table(spark, history), instant).write.parquet(output_dir)


def _run_query(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    """Run a predefined query on a data directory and write the result as Parquet."""
    catalog()[name](spark, data_dir).write.parquet(output_dir)


def _make_streaming_command(
    job_cls: type[StreamJob], schema: str | None
) -> Callable[..., None]:
    """Build a command that runs ``job_cls`` on a file stream: Parquet if ``schema`` is given, otherwise text."""

    def command(
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        every: str | None = None,
        **options
    ) -> None:
        stream = (
            watch_parquet_files(spark, input_dir, schema)
            if schema
            else watch_text_files(spark, input_dir)
        )
        if "edges" in options:
            options["stored_edges"] = open_table(spark, options.pop("edges"))
        job_cls(spark, output_dir, **options).run(stream, every)

    command.__doc__ = job_cls.__doc__
    return command


COMMANDS = {
    "two-hop-count": (counting.count_two_hop_paths, "input_dir output_dir --strict"),
    "capped-two-hop": (
        counting.list_capped_paths,
        "input_dir output_dir --cap --strict",
    ),
    "capped-edge-count": (
        counting.count_capped_edges,
        "input_dir output_dir --cap --strict",
    ),
    "closed-path-count": (
        counting.count_closed_paths,
        "input_dir output_dir --cap --strict",
    ),
    "triangle-count": (
        counting.count_triangles,
        "input_dir output_dir --cap --strict --strategy",
    ),
    "within-budget": (_run_budgeted_count, "edges --caps --max-paths"),
    "sliced-triangle-count": (_run_sliced_count, "edges output_dir --n-slices"),
    "load-edge-lines": (loading.load_edge_lines, "input_path output_dir --strict"),
    "load-edge-tokens": (loading.load_edge_tokens, "input_path output_dir --strict"),
    "load-paths": (loading.load_paths, "input_path output_dir --strict"),
    "validate": (_run_validate, "input_path output_dir"),
    "write-paths": (_run_write_paths, "edges output_dir"),
    "recheck-paths": (_run_recheck, "input_path edge_file output_dir"),
    "renumber": (_run_renumber, "edges output_dir"),
    "merge-events": (_run_merge, "edges output_dir deliveries"),
    "refresh-triangles": (_run_refresh, "input_dir events output_dir"),
    "history": (_run_history, "edges events output_dir"),
    "edges-as-of": (_run_edges_as_of, "history instant output_dir"),
    "stream-ingest": (
        _make_streaming_command(EdgeIngest, None),
        "input_dir output_dir --every",
    ),
    "stream-path-totals": (
        _make_streaming_command(PathTotals, EDGE_SCHEMA),
        "input_dir output_dir --every",
    ),
    "stream-triangle-estimate": (
        _make_streaming_command(TriangleEstimate, EDGE_SCHEMA),
        "input_dir output_dir --every --capacity",
    ),
    "stream-hourly-follows": (
        _make_streaming_command(HourlyFollows, EVENT_SCHEMA),
        "input_dir output_dir --every --max-disorder",
    ),
    "stream-chains": (
        _make_streaming_command(TwoHopChains, EVENT_SCHEMA),
        "input_dir output_dir --every --max-disorder",
    ),
    "stream-follower-counts": (
        _make_streaming_command(FollowerCounts, EVENT_SCHEMA),
        "edges input_dir output_dir --every",
    ),
    "stream-triangle-alerts": (
        _make_streaming_command(TriangleAlerts, EVENT_SCHEMA),
        "edges input_dir output_dir --every",
    ),
    "query": (_run_query, "name data_dir output_dir"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="followgraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        summary = handler.__doc__.splitlines()[0]
        # Suppress omitted options so that the called function's own defaults apply.
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=handler.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("followgraph").setLevel(logging.INFO)
    try:
        options.pop("run")(get_session(), **options)
    except (FollowGraphError, PySparkException) as error:
        log.error("%s", error)
        return 1
    return 0
