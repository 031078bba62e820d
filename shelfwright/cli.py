"""Command-line interface: ``python -m shelfwright <command>``. Paths may be any Hadoop URI."""

from __future__ import annotations

import inspect
import json
import logging
import posixpath
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs.cleaning import clean_input
from shelfwright.jobs.daily import Locations, run_daily
from shelfwright.jobs.describing import describe_catalog
from shelfwright.jobs.merging import merge_channels, merge_feed
from shelfwright.jobs.publishing import publish_table
from shelfwright.jobs.quarantine import load_csv, load_json
from shelfwright.jobs.syncing import sync_listings
from shelfwright.operators.publishing import publish_log_to_ledger
from shelfwright.operators.storefront import build_unconfirmed_history
from shelfwright.plans import get_all_plans
from shelfwright.services.http import OK
from shelfwright.services.settings import Services, load_services
from shelfwright.services.storefronts import SandboxStorefront
from shelfwright.sources.parquet import replace_table, require_non_overlapping_paths
from shelfwright.sources.tables import stream_folder
from shelfwright.streaming import ingest, monitors
from shelfwright.streaming.job import StreamJob
from shelfwright.streaming.publishing import build_publish_job
from shelfwright.streaming.unpublished import unpublished_replies

# Maps each streaming job to its (streaming, static) input tables.
STREAM_JOB_INPUTS = {
    ingest.latest_products: (["product_feed"], []),
    ingest.daily_products: (["product_feed"], []),
    ingest.validated_records: (["product_json"], []),
    monitors.feed_quality: (["product_feed"], []),
    monitors.price_watch: (["product_feed"], ["stored_products"]),
    monitors.provider_health: (["provider_calls"], []),
    unpublished_replies: (["provider_calls", "publish_log"], []),
}

OPTIONS = {
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "of the raw files",
    },
    "--mirror": {"help": "a second location for the clean table"},
    "--sandbox": {
        "action": "store_true",
        "help": "ask providers and check listings; create none",
    },
    "--run-id": {"type": int, "required": True, "help": "repeat it to resume"},
    "--execution-at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "in UTC",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; else stop when caught up"
    },
    "--log": {"help": "a table of earlier attempts; what they created is not sent"},
    "--listings": {
        "help": "with --log: an export, to find what unanswered attempts created"
    },
    "--identity": {
        "nargs": "+",
        "default": ["product_id", "sku"],
        "help": "a product's key",
    },
    "--output": {"help": "write the result there instead of showing its start"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. The process exits with a non-zero status if the job fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwright").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("shelfwright")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    options.run(SparkSession.getActiveSession() or builder.getOrCreate(), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("shelfwright", description="Product-catalog jobs on Spark.")
    add_command = _add_subcommand_group(parser, "run", "command")
    add_command("clean", _clean, "raw", "output", "--format", "--mirror")
    add_command("describe", _describe, "table", "output", "--identity")
    add_command(
        "publish",
        _publish,
        "table",
        "folder",
        "--run-id",
        "--sandbox",
        "--log",
        "--listings",
    )
    add_command("sync", _sync, "table", "log", "listings", "folder", "--sandbox")
    add_command(
        "daily",
        _daily,
        "raw",
        "folder",
        "--execution-at",
        "--format",
        "--mirror",
        "--sandbox",
    )
    add_command("ingest", _ingest, "raw", "output", "checkpoint", "--format")
    add_command("load-json", _load_json, "records", "output")
    add_command("load-csv", _load_csv, "raw", "output")
    add_command("merge", _merge, "table", "feed", "output")
    add_command("consolidate", _consolidate, "feed", "files", "records", "output")
    add_command(
        "publish-new",
        _publish_new,
        "feed",
        "folder",
        "checkpoint",
        "--every",
        "--sandbox",
    )
    add_stream_job = _add_subcommand_group(add_command("stream", _stream), "job", "job")
    for job, (streaming_tables, static_tables) in STREAM_JOB_INPUTS.items():
        add_stream_job(
            job.__name__,
            job,
            *streaming_tables,
            *static_tables,
            "output",
            "checkpoint",
            "--every",
        )
    add_query = _add_subcommand_group(add_command("query", _query), "plan", "name")
    for name, plan in sorted(get_all_plans().items()):
        add_query(name, plan, "data_dir", "--output")
    return parser


def _add_subcommand_group(
    parent: ArgumentParser, dest: str, metavar: str
) -> Callable[..., ArgumentParser]:
    """Return a function that registers a subcommand and stores its handler in option ``dest``."""
    subparsers = parent.add_subparsers(required=True, metavar=metavar)

    def add_subcommand(name: str, handler: Callable, *arguments: str) -> ArgumentParser:
        description = inspect.getdoc(handler).replace("``", "")
        parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parser.set_defaults(**{dest: handler})
        for argument in arguments:
            parser.add_argument(argument, **OPTIONS.get(argument, {}))
        return parser

    return add_subcommand


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Clean raw products into a Parquet table."""
    clean_input(
        spark,
        _resolve_raw_input(spark, options, options.output),
        options.output,
        options.mirror,
    )


def _describe(spark: SparkSession, options: Namespace) -> None:
    """Generate and store descriptions for products that are new, changed or use the template."""
    products_df = spark.read.parquet(options.table)
    services = load_services(spark)
    described_df = describe_catalog(
        products_df, services, options.output, options.identity
    )
    described_df.groupBy("action", "description_source").count().show()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Describe and publish the products of a Parquet table."""
    services = _build_services(spark, options)
    output_dir = _resolve_output_dir(options.folder, options)
    history_df = _load_publish_history(spark, options) if options.log else None
    result = publish_table(
        spark, options.table, services, output_dir, options.run_id, history_df
    )
    print(json.dumps(result))
    if result["statusCode"] != OK:
        raise SystemExit(1)


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Create missing listings, correct prices and unpublish duplicates."""
    input_dfs = map(spark.read.parquet, (options.table, options.log, options.listings))
    results_df = sync_listings(
        *input_dfs,
        _build_services(spark, options),
        _resolve_output_dir(options.folder, options),
    )
    results_df.groupBy("action", "status").count().show()


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Clean, validate, describe, publish and report. Reuse an execution time to resume its run."""
    paths = Locations.under(
        _resolve_output_dir(options.folder, options), options.mirror
    )
    raw = _resolve_raw_input(spark, options, paths.clean_table)
    metrics_df = run_daily(
        spark, raw, paths, _build_services(spark, options), options.execution_at
    )
    print(json.dumps(metrics_df.first().asDict()))


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Incrementally ingest new products from unprocessed raw files."""
    paths = (options.raw, options.output, options.checkpoint)
    products_df = ingest.ingest_new_files(spark, *paths, options.format)
    print(f"{options.output} holds {products_df.count()} products")


def _load_json(spark: SparkSession, options: Namespace) -> None:
    """Load a table of JSON records and quarantine those that violate the data contract."""
    require_non_overlapping_paths(spark, options.records, options.output)
    routed = load_json(spark.read.parquet(options.records), options.output)
    routed.rows.groupBy("route").count().show()


def _load_csv(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files into a typed, clean table and quarantine data contract violations."""
    load_csv(spark, options.raw, options.output).rows.groupBy("route").count().show()


def _consolidate(spark: SparkSession, options: Namespace) -> None:
    """Build one catalog from a feed, a table of CSV files and a table of JSON records."""
    input_paths = (options.feed, options.files, options.records)
    require_non_overlapping_paths(spark, *input_paths, options.output)
    merged = merge_channels(*map(spark.read.parquet, input_paths), options.output)
    merged.products.groupBy("price_channel").count().show()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a feed into a product table by sku."""
    stored_df = spark.read.parquet(options.table)
    feed_df = spark.read.parquet(options.feed)
    merge_feed(stored_df, feed_df, options.output).products.groupBy(
        "action"
    ).count().show()


def _publish_new(spark: SparkSession, options: Namespace) -> None:
    """Clean, describe and publish each product once, as feed files arrive."""
    feed_df = stream_folder(spark, options.feed, "product_feed")
    paths = (
        _resolve_output_dir(options.folder, options),
        _resolve_output_dir(options.checkpoint, options),
    )
    _run_streaming_job(
        build_publish_job(feed_df, _build_services(spark, options), *paths), options
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over Parquet landing directories."""
    streaming_tables, static_tables = STREAM_JOB_INPUTS[options.job]
    input_dfs = [
        stream_folder(spark, getattr(options, name), name) for name in streaming_tables
    ]
    input_dfs += [spark.read.parquet(getattr(options, name)) for name in static_tables]
    _run_streaming_job(
        options.job(*input_dfs, options.output, options.checkpoint), options
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a directory of shop tables."""
    require_non_overlapping_paths(spark, options.data_dir, options.output)
    result_df = options.plan(spark, options.data_dir)
    if options.output:
        replace_table(result_df, options.output)
    else:
        result_df.show(truncate=40)


def _run_streaming_job(job: StreamJob, options: Namespace) -> None:
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        print(f"caught up; the output holds {job.catch_up().count()} rows")


def _resolve_raw_input(
    spark: SparkSession, options: Namespace, clean_table_path: str
) -> DataFrame | str:
    require_non_overlapping_paths(spark, options.raw, clean_table_path, options.mirror)
    return options.raw if options.format == "csv" else spark.read.parquet(options.raw)


def _load_publish_history(spark: SparkSession, options: Namespace) -> DataFrame:
    log_df = spark.read.parquet(options.log)
    history_df = publish_log_to_ledger(log_df)
    if options.listings:
        history_df = history_df.union(
            build_unconfirmed_history(log_df, spark.read.parquet(options.listings))
        )
    return history_df


def _build_services(spark: SparkSession, options: Namespace) -> Services:
    services = load_services(spark)
    return (
        replace(services, storefront=SandboxStorefront())
        if options.sandbox
        else services
    )


def _resolve_output_dir(base_dir: str, options: Namespace) -> str:
    """Isolate sandbox output in a subdirectory so real runs don't treat it as published."""
    return posixpath.join(base_dir, "sandbox") if options.sandbox else base_dir
