"""Turn the logs of tag readers into tables of how soon, how often and how far fish swim up a flume."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Sequence

from fishladder import streaming
from fishladder.config import ATTEMPT_RATE, MODES, StudyConfig
from fishladder.jobs.corrections import CorrectableExport
from fishladder.jobs.exports import run_study
from fishladder.jobs.ingest import FILES_PER_BATCH, LogIngest
from fishladder.plans import named_queries
from fishladder.session import build_session
from fishladder.sources.tables import WRITE_OPTIONS, StoredTable
from fishladder.study import Study

LIVE_JOBS: dict[str, type[streaming.LiveJob]] = {
    "log-ingest": streaming.LiveLogIngest,
    "distinct-reads": streaming.DistinctReads,
    "runs": streaming.LiveRuns,
    "presences": streaming.LivePresences,
    "best-ascents": streaming.BestAscents,
    "full-passages": streaming.FullPassages,
    "antenna-activity": streaming.AntennaActivity,
    "off-roster-alerts": streaming.OffRosterAlerts,
    "unseen-alerts": streaming.UnseenAlerts,
}
# Each assignment is parsed as a line of TOML.
_ASSIGNMENT_ARG_OPTIONS = {
    "dest": "assignments",
    "nargs": "+",
    "default": [],
    "metavar": "NAME=VALUE",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fishladder", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run = commands.add_parser(
        "run", help="write a study's exports from its raw downloads"
    )
    run.add_argument("study_dir")
    run.add_argument("output_dir")
    run.add_argument(
        "--modes",
        nargs="+",
        choices=[mode.name for mode in MODES],
        default=[ATTEMPT_RATE.name],
    )
    run.add_argument(
        "--gap",
        type=float,
        help="seconds without a read that end an attempt (default 40)",
    )
    run.add_argument("--format", choices=list(WRITE_OPTIONS), default="parquet")
    run.add_argument(
        "--downloads", help="folder of raw downloads (default STUDY_DIR/downloads)"
    )
    run.set_defaults(command=_run)

    ingest = commands.add_parser(
        "ingest", help="load new downloads into a table of clean reads"
    )
    ingest.add_argument("downloads_dir")
    ingest.add_argument("output_dir")
    ingest.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    ingest.add_argument(
        "--study", help="study folder whose study.toml holds the cleaning thresholds"
    )
    ingest.set_defaults(command=_ingest)

    correct = commands.add_parser(
        "correct", help="update a stored attempt-rate table from corrected sheets"
    )
    correct.add_argument("study_dir")
    correct.add_argument(
        "sheets_dir", help="folder with the corrected periods and subjects"
    )
    correct.add_argument(
        "output_dir", help="holds the table, which is first built if it is missing"
    )
    correct.set_defaults(command=_correct)

    query = commands.add_parser(
        "query", help="run a named query, and show or store its result"
    )
    query.add_argument("name", choices=list(named_queries()), metavar="NAME")
    query.add_argument("study_dir")
    query.add_argument(
        "output_dir",
        nargs="?",
        help="gets the result, and any tables that the query keeps",
    )
    query.add_argument("--format", choices=list(WRITE_OPTIONS), default="parquet")
    query.add_argument(
        "--set",
        **_ASSIGNMENT_ARG_OPTIONS,
        help="options of the query, such as tag=610000000001",
    )
    query.set_defaults(command=_query)

    watch = commands.add_parser(
        "watch", help="follow a folder of arriving Parquet files"
    )
    watch.add_argument("job", choices=list(LIVE_JOBS))
    watch.add_argument("study_dir")
    watch.add_argument("feed_dir")
    watch.add_argument("output_dir")
    watch.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up and stop)",
    )
    watch.add_argument("--files-per-batch", type=int)
    watch.add_argument(
        "--set",
        **_ASSIGNMENT_ARG_OPTIONS,
        help="settings that override study.toml, such as silence_s=300",
    )
    watch.set_defaults(command=_watch)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run(arguments: argparse.Namespace) -> None:
    run_study(
        build_session(),
        arguments.study_dir,
        arguments.output_dir,
        arguments.modes,
        arguments.gap,
        file_format=arguments.format,
        downloads_dir=arguments.downloads,
        on_export=lambda mode, table: print(f"{mode}: {table.path}"),
    )


def _ingest(arguments: argparse.Namespace) -> None:
    spark = build_session()
    config = (
        Study.open(spark, arguments.study).config if arguments.study else StudyConfig()
    )
    job = LogIngest(
        spark,
        arguments.downloads_dir,
        arguments.output_dir,
        arguments.files_per_batch,
        config,
    )
    job.run()
    job.manifest.read().groupBy("status").count().orderBy("status").show()


def _correct(arguments: argparse.Namespace) -> None:
    spark = build_session()
    export = CorrectableExport(
        Study.open(spark, arguments.study_dir), arguments.output_dir
    )
    sheets = Study.open(spark, arguments.sheets_dir)
    export.correct(sheets.table("periods"), sheets.table("subjects")).groupBy(
        "change_kind"
    ).count().show()


def _query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    query = named_queries()[arguments.name]
    options = tomllib.loads("\n".join(arguments.assignments))
    if arguments.output_dir is None:
        query(spark, arguments.study_dir, **options).show(truncate=False)
        return
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = f"{arguments.output_dir}/tables"
    result = StoredTable(
        spark, f"{arguments.output_dir}/result", file_format=arguments.format
    )
    result.replace(query(spark, arguments.study_dir, **options))
    print(result.path)


def _watch(arguments: argparse.Namespace) -> None:
    spark = build_session()
    settings = tomllib.loads("\n".join(arguments.assignments))
    job = LIVE_JOBS[arguments.job](
        Study.open(spark, arguments.study_dir, **settings), arguments.output_dir
    )
    feed = job.read_feed(arguments.feed_dir, arguments.files_per_batch)
    if arguments.every:
        job.start(feed, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(feed)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
