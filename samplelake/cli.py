"""Run an archive's batch jobs, continuous jobs and queries."""

import inspect
import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from samplelake import queries
from samplelake.plans import (
    enrichment,
    export,
    intake,
    learning,
    loading,
    maintenance,
    repair,
    summaries,
)
from samplelake.session import LARGE_CONTENT_SETTINGS, build_session
from samplelake.sources.archive import Archive
from samplelake.sources.scratch import scratch_scope
from samplelake.sources.tables import TABLES
from samplelake.sources.web import ProxyDownloader
from samplelake.streaming import intake as continuous_intake
from samplelake.streaming import monitoring
from samplelake.streaming.runner import read_inbox

BATCH_JOBS = (
    loading.create_archive,
    loading.import_database,
    loading.load_dump,
    loading.dump_table,
    loading.store_blobs,
    loading.list_store,
    intake.ingest_submissions,
    intake.fetch_task_urls,
    intake.process_url_tasks,
    intake.process_and_enrich_downloads,
    enrichment.enrich_pending_samples,
    enrichment.apply_enrichments,
    enrichment.retype_catalog,
    export.export_daily_lists,
    export.resume_daily_export,
    export.export_hash_index,
    export.verify_export,
    maintenance.nightly_maintenance,
    *maintenance.NIGHTLY_JOBS,
    maintenance.anonymize_deleted_users,
    maintenance.purge_expired_data,
    maintenance.compact_table,
    repair.validate_catalog,
    repair.merge_duplicate_samples,
    repair.adopt_orphan_blobs,
    repair.recover_from_store,
    repair.requeue_stranded_tasks,
    summaries.summarize_api_users,
    summaries.publish_hash_filter,
    summaries.screen_submissions,
    summaries.index_file_strings,
    learning.learn_file_types,
    learning.predict_task_yield,
    learning.cluster_api_users,
    learning.forecast_api_load,
)

# Maps each streaming job to the tables whose rows arrive in its inbox.
STREAMING_JOBS = {
    continuous_intake.ingest_submissions: "submissions",
    continuous_intake.ingest_downloads: "responses",
    continuous_intake.enrich_pending: "samples",
    continuous_intake.run_live_archive: "submissions responses",
    monitoring.count_api_calls: "api_calls",
    monitoring.track_catalog_figures: "samples",
    monitoring.alert_on_bursts: "api_calls",
    monitoring.watch_new_hosts: "submissions",
}

# Maps job and query parameter names to CLI options: (flag, type converter, help text).
OPTIONS = {
    "now": ("--now", int, "the time of the run in epoch seconds (default: the clock)"),
    "site": ("--site", str, "the site's own name"),
    "export_folder": ("--export-folder", str, "an existing folder of published lists"),
    "from_midnight": ("--from-midnight", bool, "cut days at midnight UTC"),
    "closed_only": ("--closed-only", bool, "export only days that have ended"),
    "store_only": (
        "--store-only",
        bool,
        "read contents from the file store, not the blobs table",
    ),
    "dump_folder": ("--dump-folder", str, "the folder of the text dump"),
    "table": ("--table", str, f"one of {', '.join(TABLES)}"),
    "table_name": ("--table", str, f"one of {', '.join(TABLES)}"),
    "download": (
        "--proxy",
        ProxyDownloader,
        "the proxy for all downloads, such as socks5h://host:9050",
    ),
    "jdbc_options": (
        "--jdbc-options",
        lambda path: json.loads(Path(path).read_text()),
        "a JSON file with the url, user and password of the database",
    ),
    "connections": ("--connections", int, "parallel connections per table"),
    "attempts": ("--attempts", int, "how often to try for a consistent copy"),
    "raw_days": ("--raw-days", int, "days for which calls stay raw"),
    "per_user_days": (
        "--per-user-days",
        int,
        "days for which daily counts keep their user",
    ),
    "threshold": ("--threshold", int, "calls in ten minutes that are still no alert"),
    "since": ("--since", int, "the start of the range in epoch seconds"),
    "until": ("--until", int, "the end of the range in epoch seconds, not included"),
    "start": ("--start", date.fromisoformat, "the first day, as YYYY-MM-DD"),
    "test_from": (
        "--test-from",
        date.fromisoformat,
        "hold out tasks started from this day on",
    ),
    "text": ("--text", str, "the whole string to look for"),
    "by_signatures": ("--by-signatures", bool, "take types from the format signatures"),
    "signatures": ("--signatures", str, "CSV files with further format signatures"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("samplelake").setLevel(logging.INFO)
    spark = build_session(
        f"samplelake {args.function.__name__}",
        LARGE_CONTENT_SETTINGS if args.large_files else {},
    )
    with scratch_scope(spark):
        args.execute(spark, args)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job or query, deriving its options from the function signature."""
    parser = ArgumentParser(prog="samplelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="KIND")
    for kind, summary, functions, execute in (
        ("run", "run a batch job", BATCH_JOBS, _run_job),
        (
            "stream",
            "run a continuous job on the files that arrive in a folder",
            STREAMING_JOBS,
            _run_stream,
        ),
        (
            "query",
            "answer a query without changing the archive",
            queries.all_queries(),
            _run_query,
        ),
        (
            "show",
            "look something up in the archive",
            [superseded, files_with_string],
            _print_lines,
        ),
    ):
        commands = subparsers.add_parser(kind, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            help_text = inspect.getdoc(function).splitlines()[0]
            command = commands.add_parser(
                function.__name__,
                help=help_text.replace("%", "%%"),
                description=help_text,
            )
            command.set_defaults(
                function=function, execute=execute, output=None, store=None
            )
            _add_location_arguments(
                command, kind, inspect.signature(function).parameters
            )
            _add_options(command, inspect.signature(function).parameters)
    return parser


def superseded(archive: Archive) -> list[str]:
    """List the table data that newer commits have replaced, which can be removed while no job runs."""
    return archive.superseded()


def files_with_string(archive: Archive, text: str) -> Iterator[str]:
    """List the files that hold a string, from the index that index_file_strings has written."""
    return (
        row.sha256 for row in summaries.find_string(archive, text).toLocalIterator()
    )


def _add_location_arguments(
    command: ArgumentParser, kind: str, parameters: Mapping[str, inspect.Parameter]
) -> None:
    if "archive" in parameters or "folder" in parameters:
        command.add_argument("--input", required=True, help="the folder of the archive")
    if "archive" in parameters and kind != "show":
        command.add_argument(
            "--output",
            help="the folder for changed tables and new files (default: the input)",
        )
        command.add_argument(
            "--store", help="the file store (default: the folder 'store' in the output)"
        )
    if kind == "stream":
        command.add_argument(
            "--inbox", required=True, help="the folder in which Parquet files arrive"
        )
        command.add_argument("--files-per-batch", type=int, default=1_000)
        command.add_argument(
            "--every", help="keep running, at an interval such as '10 seconds'"
        )
    elif kind != "show":
        command.add_argument(
            "--rows-to", help="a new folder for the result rows, as Parquet"
        )
    command.add_argument(
        "--large-files", action="store_true", help="contents often exceed 500 KB"
    )


def _add_options(
    command: ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    for name, parameter in parameters.items():
        if name not in OPTIONS:
            continue
        flag, converter, help_text = OPTIONS[name]
        if converter is bool:
            command.add_argument(flag, dest=name, action="store_true", help=help_text)
            continue
        default = (
            int(time.time())
            if name == "now" and parameter.default is not None
            else parameter.default
        )
        required = default is parameter.empty
        command.add_argument(
            flag,
            dest=name,
            type=converter,
            default=default,
            required=required,
            help=help_text,
        )


def _get_options(args: Namespace) -> dict[str, object]:
    return {name: value for name, value in vars(args).items() if name in OPTIONS}


def _archive(spark: SparkSession, args: Namespace) -> Archive:
    return Archive(spark, args.output or args.input, base=args.input, store=args.store)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    result = args.function(
        _archive(spark, args) if "input" in args else spark, **_get_options(args)
    )
    if args.rows_to:
        result.rows.write.parquet(args.rows_to)
    print(json.dumps(result.counts))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    input_stream = read_inbox(
        spark, STREAMING_JOBS[args.function], args.inbox, args.files_per_batch
    )
    args.function(
        _archive(spark, args), input_stream, args.every, **_get_options(args)
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result_df: DataFrame = args.function(spark, args.input, **_get_options(args))
    if args.rows_to:
        result_df.write.parquet(args.rows_to)
    else:
        result_df.show(truncate=70)


def _print_lines(spark: SparkSession, args: Namespace) -> None:
    for line in args.function(_archive(spark, args)):
        print(line)
