"""Command-line entry point. Run ``python -m martsmith``, or pass this file to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from martsmith.catalog import discover_batch_jobs, discover_stream_jobs
from martsmith.operators.reshape import first_rows, with_load_date, get_session_date
from martsmith.plans.checks import FailedCheckError, read_check_report
from martsmith.plans.colocate import (
    extend_colocated,
    maintain_colocated,
    store_colocated,
)
from martsmith.plans.config import Config, ConfigError, load_config
from martsmith.plans.erase import erase
from martsmith.plans.load import build_load_report, load_targets, build_target_rows
from martsmith.plans.refresh import refresh
from martsmith.plans.rollback import roll_back, require_versioned_warehouse
from martsmith.plans.stage import feed_rows, stage_feeds, build_staging_report
from martsmith.plans.unload import unload
from martsmith.privacy.erasure import get_consumers_due_for_erasure
from martsmith.sources.records import UnclosedQuoteError
from martsmith.storage.exports import DamagedExportError
from martsmith.storage.history import FeedHistory
from martsmith.storage.snapshots import (
    EmptyDeliveryError,
    MissingSnapshotError,
    StagingArea,
)
from martsmith.storage.suppression import SuppressionList
from martsmith.storage.tables import StoredTable
from martsmith.storage.upkeep import Upkeep, maintain
from martsmith.storage.warehouse import CatalogWarehouse
from martsmith.streaming.state import StatefulJob, StateRebuildError

_EXPECTED_ERRORS = (
    ConfigError,
    DamagedExportError,
    EmptyDeliveryError,
    FailedCheckError,
    MissingSnapshotError,
    StateRebuildError,
    UnclosedQuoteError,
)


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martsmith").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    try:
        options.run(options)
    except _EXPECTED_ERRORS as exc:
        raise SystemExit(f"martsmith: {exc}") from exc


def _stage(options: argparse.Namespace) -> None:
    """Ingest feeds into the staging area by load date."""
    config = _load_cli_config(options)
    config = config.covering(stage=options.names or config.stage)
    spark = _get_spark_session()
    load_date = stage_feeds(spark, config, options.date)
    build_staging_report(spark, config, load_date).show(
        len(config.stage), truncate=False
    )


def _load(options: argparse.Namespace) -> None:
    """Rebuild targets from staging and publish them together."""
    config = _load_cli_config(options)
    config = config.covering(load=options.names or config.load)
    spark = _get_spark_session()
    load_targets(spark, config, options.date or date.max)
    build_load_report(spark, config).show(len(config.load), truncate=False)
    if config.checks:
        read_check_report(spark, config).show(
            sum(map(len, config.checks.values())), truncate=False
        )


def _refresh(options: argparse.Namespace) -> None:
    """Stage feeds, then load targets. Resumes the previous run if it did not finish."""
    config = _load_cli_config(options)
    refresh(
        _get_spark_session(),
        config,
        options.date,
        only_stage=options.names or None,
        start_over=options.start_over,
    )


def _preview(options: argparse.Namespace) -> None:
    """Show the schema and a few rows of feeds or targets without publishing them."""
    config = _load_cli_config(options)
    spark = _get_spark_session()
    for name in options.names or config.stage:
        if name in config.targets:
            df = build_target_rows(spark, config, name, options.date or date.max)
        else:
            feed = config.covering(stage=[name]).feeds[name]
            df = with_load_date(
                feed_rows(spark, feed), options.date or get_session_date(spark)
            )
        print(name)
        df.printSchema()
        first_rows(df, options.rows).show(options.rows, truncate=False)


def _release(options: argparse.Namespace) -> None:
    """Show the published release, after registering its tables in the catalog or rolling back to an earlier one."""
    config = _load_cli_config(options)
    warehouse = require_versioned_warehouse(config)
    spark = _get_spark_session()
    if options.roll_back is not None:
        roll_back(spark, config, options.roll_back)
    elif isinstance(warehouse, CatalogWarehouse):
        warehouse.register(spark)
    release = warehouse.open(spark)
    print(
        f"Release {release.number}",
        *(f"{table:32} {load.place}" for table, load in release.loads.items()),
        sep="\n",
    )


def _colocate(options: argparse.Namespace) -> None:
    """Write the fact and its dimension as co-bucketed tables, or append the staged sales and new members to them."""
    config = _load_cli_config(options)
    as_of_date = options.date or date.max
    if options.append is None:
        store_colocated(_get_spark_session(), config, as_of_date, options.where)
    else:
        extend_colocated(
            _get_spark_session(),
            config,
            as_of_date,
            options.where,
            options.append,
            with_new_members=True,
        )


def _export(options: argparse.Namespace) -> None:
    """Export feeds to downstream systems as delimited files with a manifest."""
    config = _load_cli_config(options)
    for feed in options.names or config.exports:
        unload(_get_spark_session(), config, feed)


def _drift(options: argparse.Namespace) -> None:
    """Show schema drift in staged feeds: the load date range of each column name and type."""
    config = _load_cli_config(options)
    for feed in options.names or config.stage:
        report = FeedHistory.of(
            StagingArea(_get_spark_session(), config.staging_root),
            feed,
            options.date or date.max,
        ).report()
        date_ranges = report.groupBy(*report.drop("load_date").columns).agg(
            F.min("load_date"), F.max("load_date")
        )
        print(feed)
        date_ranges.orderBy("column_name", "min(load_date)").show(
            date_ranges.count(), truncate=False
        )


def _maintain(options: argparse.Namespace) -> None:
    """Compact staged feeds and colocated tables, and print the directories for a retention job to delete."""
    config = _load_cli_config(options)
    spark = _get_spark_session()
    staging = StagingArea(spark, config.staging_root)
    stale_dirs = []
    for feed in config.covering(stage=options.names or list(config.upkeep)).stage:
        result = maintain(
            staging,
            feed,
            options.date or get_session_date(spark),
            config.upkeep.get(feed, Upkeep()),
        )
        stale_dirs += result.expired_folders + staging.unused_folders(feed)
    if config.colocation and not options.names:
        stale_dirs += maintain_colocated(spark, config)
    if config.warehouse:
        stale_dirs += config.warehouse.expired_folders(
            spark, (target.table for target in config.targets.values())
        )
    for path in stale_dirs:
        print(path)


def _erase(options: argparse.Namespace) -> None:
    """Erase consumers from staging and the mart, and print the stale directories for a retention job to delete."""
    config = _load_cli_config(options)
    spark = _get_spark_session()
    consumers = get_consumers_due_for_erasure(
        spark.read.parquet(options.requests), options.date or get_session_date(spark)
    )
    for path in erase(spark, config, consumers).stale_folders:
        print(path)


def _list(options: argparse.Namespace) -> None:
    """List the built-in batch and streaming jobs."""
    for name, job in (discover_batch_jobs() | discover_stream_jobs()).items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """Run a built-in batch job on a directory of raw tables."""
    job = discover_batch_jobs()[options.name]
    date_params = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.annotation is date
    ]
    job_kwargs = {
        "work_dir": options.work_dir,
        date_params[0] if date_params else "date": options.date,
    }
    result = _invoke_job(job, _get_spark_session(), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables from files in a landing directory."""
    job_cls = discover_stream_jobs()[options.name]
    spark = _get_spark_session()
    dimension = StoredTable(spark, options.dimension) if options.dimension else None
    suppression_list = (
        SuppressionList.of(spark, options.erasures_of) if options.erasures_of else None
    )
    job_kwargs = {
        "dimension": dimension,
        "suppressed": suppression_list,
        "state_partitions": options.state_partitions,
    }
    job = _invoke_job(job_cls, spark, options.work_dir, **job_kwargs)
    if options.rebuild_state:
        if not isinstance(job, StatefulJob):
            raise StateRebuildError(f"{options.name} has no state")
        job = job.rebuild_state(options.landing_dir)
    job.start(
        *job.landed_in(options.landing_dir), every=options.every
    ).awaitTermination()
    for path in (
        job.stale_folders() if suppression_list or options.rebuild_state else ()
    ):
        print(path)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("martsmith").getOrCreate()


def _load_cli_config(options: argparse.Namespace) -> Config:
    return load_config(*options.config, **dict(options.variables))


def _invoke_job(job: Callable, *arguments: object, **options: object) -> Any:
    """Call a job with the non-None options, or exit if they do not match its signature."""
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    try:
        inspect.signature(job).bind(*arguments, **job_kwargs)
    except TypeError as exc:
        raise SystemExit(f"martsmith: {job.__name__}: {exc}") from exc
    return job(*arguments, **job_kwargs)


def _variable(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martsmith", description="Stage feeds and load a data mart on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_config_command(
        name: str, handler: Callable, names_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        if names_help:
            subparser.add_argument("names", nargs="*", help=names_help)
        subparser.add_argument(
            "-c",
            "--config",
            action="append",
            required=True,
            help="TOML or YAML; later files win",
        )
        subparser.add_argument(
            "--set",
            dest="variables",
            action="append",
            default=[],
            type=_variable,
            metavar="NAME=VALUE",
            help="the value of ${NAME} in the configuration",
        )
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            help="the load date; by default today or the newest",
        )
        return subparser

    add_config_command("stage", _stage, "feeds to stage instead of the configured list")
    add_config_command("load", _load, "targets to load instead of the configured list")
    refresh_parser = add_config_command(
        "refresh", _refresh, "stage only these feeds and leave the run open"
    )
    refresh_parser.add_argument(
        "--start-over", action="store_true", help="abandon a run that did not finish"
    )
    add_config_command("preview", _preview, "feeds or targets to show").add_argument(
        "--rows", type=int, default=5
    )
    add_config_command("release", _release).add_argument(
        "--roll-back", type=int, metavar="NUMBER"
    )
    colocate_parser = add_config_command("colocate", _colocate)
    colocate_parser.add_argument(
        "--append",
        type=int,
        metavar="BATCH",
        help="append once under this rising number",
    )
    colocate_parser.add_argument(
        "--where", default="true", help="a SQL condition on the fact rows to take"
    )
    add_config_command(
        "export", _export, "feeds to deliver instead of all that have an export"
    )
    add_config_command(
        "drift", _drift, "feeds to describe instead of the configured list"
    )
    add_config_command(
        "maintain", _maintain, "feeds to maintain instead of all that have an upkeep"
    )
    erase_parser = add_config_command("erase", _erase)
    erase_parser.add_argument(
        "requests", help="a Parquet table of consumer_id and requested_on"
    )
    add_command("list", _list)

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name",
        choices=discover_batch_jobs(),
        metavar="name",
        help="one of the jobs that 'list' shows",
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the load date, cutover or reporting day of the job",
    )
    job_parser.add_argument(
        "--work-dir", help="where a job that stores tables keeps them"
    )
    job_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default the first rows are shown",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=discover_stream_jobs())
    stream_parser.add_argument(
        "landing_dir",
        help="holds a folder of Parquet files for each raw table that the stream reads",
    )
    stream_parser.add_argument(
        "work_dir", help="holds the stream's tables and saved progress"
    )
    stream_parser.add_argument(
        "--every",
        help="such as '5 minutes'; by default the stream stops once it has caught up",
    )
    stream_parser.add_argument(
        "--dimension", help="the stored registration dimension, for TransactionFact"
    )
    stream_parser.add_argument(
        "--erasures-of",
        metavar="STAGING_ROOT",
        help="keep the consumers erased from this staging area out, and print the folders for a retention job",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="takes effect in the first run, or with --rebuild-state",
    )
    stream_parser.add_argument(
        "--rebuild-state",
        action="store_true",
        help="first build the state again from the landed files, without erased consumers; the tables stay",
    )
    return parser


if __name__ == "__main__":
    main()
