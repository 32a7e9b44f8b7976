"""Run a job or a query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ludolake.jobs import (
    admission,
    catalogs,
    catch_up,
    chain,
    cleaned_zone,
    export,
    raw_zone,
    report,
    retention,
    scraping,
    uploads,
    warehouse,
)
from ludolake.queries import get_all_queries
from ludolake.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    "publish-usage": raw_zone.publish_usage,
    "publish-details": raw_zone.publish_details,
    "publish-whole-records": raw_zone.publish_whole_records,
    "publish-app-lists": raw_zone.publish_app_lists,
    "plan-fetches": catalogs.plan_fetches,
    "publish-media": raw_zone.publish_media,
    "publish-streams": raw_zone.publish_streams,
    "publish-studio-list": scraping.publish_studio_list,
    "publish-store-catalog": scraping.publish_store_catalog,
    "upload-flat-files": uploads.upload_flat_files,
    "upload-deliveries": uploads.upload_deliveries,
    "publish-poll-files": raw_zone.publish_poll_files,
    "rebuild-stream-master": raw_zone.rebuild_stream_master,
    "import-stream-master": raw_zone.import_stream_master,
    "admit-inputs": admission.admit_inputs,
    "refresh-games": cleaned_zone.refresh_games,
    "refresh-media": cleaned_zone.refresh_media,
    "refresh-streams": cleaned_zone.refresh_streams,
    "refresh-lake": cleaned_zone.refresh_lake,
    "clean-uploads": chain.clean_uploads,
    "clean-admitted": chain.clean_admitted,
    "clean-stream-master": chain.clean_stream_master,
    "clean-ingested-details": chain.clean_ingested_details,
    "refresh-warehouse": warehouse.refresh_warehouse,
    "publish-report": report.publish_report,
    "export-database": export.export_database,
    "catch-up-polls": catch_up.catch_up_polls,
    "catch-up-usage": catch_up.catch_up_usage,
    "catch-up-details": catch_up.catch_up_details,
    "catch-up-audience": catch_up.catch_up_audience,
    "deliveries-to-games": chain.deliveries_to_games,
    "polls-to-streamed-games": chain.polls_to_streamed_games,
    "landed-to-games": chain.landed_to_games,
    "landed-to-views": chain.landed_to_views,
    "list-superseded": retention.list_superseded,
}


def _add_job_subcommand(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    """Add a subcommand that exposes the job's string parameters. Parameters with defaults become options."""
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation in (str, str | None):
            is_required = parameter.default is parameter.empty
            job_parser.add_argument(
                parameter.name if is_required else f"--{parameter.name}",
                default=argparse.SUPPRESS,
            )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ludolake", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_job_subcommand(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Answer one of the ready-made queries."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("folder", help="the raw inputs or a loaded lake")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job or query and show the first rows of its result."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ludolake").setLevel(logging.INFO)
    spark = build_session()
    command = options.pop("command")
    num_rows = options.pop("show")
    if command in JOBS:
        result = JOBS[command](spark, **options)
    else:
        result = get_all_queries()[options["name"]](spark, options["folder"])
        if options["output"]:
            result.write.parquet(options["output"])
            result = spark.read.parquet(options["output"])
    result.show(num_rows, truncate=40)
