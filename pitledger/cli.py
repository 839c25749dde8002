"""The command line: run a batch job, follow a stream, train a model or write a report."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitledger.config import DEFAULT_RULES, Rules
from pitledger.enrichment import previews
from pitledger.enrichment.enricher import Enricher
from pitledger.models.categories import suggest_unit_categories
from pitledger.models.duties import cluster_truck_duties
from pitledger.models.locations import learn_location_matcher
from pitledger.models.payloads import estimate_missing_payloads
from pitledger.models.voids import predict_voided_dumps
from pitledger.plans.archive import archive_steps, restore_steps
from pitledger.plans.backfill import backfill_steps
from pitledger.plans.closing import close_period
from pitledger.plans.corrections import correct_ledger
from pitledger.plans.duplicates import MERGED_TABLES, deduplication_steps
from pitledger.plans.enrich import carry_over, enrichment_steps
from pitledger.plans.incremental import advance
from pitledger.plans.job import run_job
from pitledger.plans.master_updates import reflag_steps
from pitledger.plans.reconcile import reconcile
from pitledger.plans.release import import_steps, release_steps
from pitledger.plans.repair import repair_steps
from pitledger.plans.routines import NAMESPACE, deploy_routines
from pitledger.reports import fleet, flows, production, stockpiles
from pitledger.session import build_session
from pitledger.sources.store import Store
from pitledger.sources.tables import Tables, table_path
from pitledger.stewardship import (
    aliases,
    equipment,
    feed,
    labels,
    locations,
    master_data,
    profiles,
    quarantine,
    zones,
)
from pitledger.streaming import deliveries, enrichment, operations
from pitledger.streaming.runtime import read_stream

JOBS = {
    "enrich": enrichment_steps,
    "release": release_steps,
    "import": import_steps,
    "reflag": reflag_steps,
    "repair": repair_steps,
    "archive": archive_steps,
    "restore": restore_steps,
    "backfill": backfill_steps,
    "deduplicate": deduplication_steps,
}

MODELS = {
    "payloads": estimate_missing_payloads,
    "voids": predict_voided_dumps,
    "categories": suggest_unit_categories,
    "duties": cluster_truck_duties,
    "locations": learn_location_matcher,
}

# Maps each stream name to its source table and start function.
STREAMS = {
    "enrich": ("movements", enrichment.start_enrichment),
    "hopper-feed": ("movements", operations.start_hopper_feed),
    "truck-sessions": ("movements", operations.start_truck_sessions),
    "upsert": ("raw_movements", deliveries.start_upsert),
    "aliases": ("raw_movements", deliveries.start_alias_learning),
    "shift-tonnage": ("raw_movements", deliveries.start_shift_tonnage),
    "lateness": ("raw_movements", deliveries.start_lateness),
}

_REPORT_MODULES = (
    *(previews, fleet, flows, production, stockpiles),
    *(
        aliases,
        equipment,
        feed,
        labels,
        locations,
        master_data,
        profiles,
        quarantine,
        zones,
    ),
)

# Register every function in the report modules whose first parameters are `spark` and `data_dir`.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def _open_tables_and_store(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Tables, Store]:
    tables = Tables.from_folder(spark, args.input)
    store = Store(spark, args.output)
    if args.carry_over:
        tables = carry_over(tables, store)
    if args.merged_master_data:
        tables = carry_over(tables, store, MERGED_TABLES)
    return tables, store


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    tables, store = _open_tables_and_store(spark, args)
    run_job(store, args.name, JOBS[args.name](tables, args.rules), run_id=args.run_id)


def _advance(spark: SparkSession, args: argparse.Namespace) -> None:
    tables, store = _open_tables_and_store(spark, args)
    advance(
        store, tables, args.landed_before, args.rules, args.run_id, release=args.release
    )


def _deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    tables, store = _open_tables_and_store(spark, args)
    deploy_routines(store, tables, args.rules, args.database)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    tables, store = _open_tables_and_store(spark, args)
    baseline = store.as_of(args.since_run).read("movements") if args.since_run else None
    reconcile(
        store, tables.raw_movements, store.as_of(args.import_run), baseline, args.rules
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.output)
    correct_ledger(store, store.as_of(args.old_run), store.as_of(args.new_run))


def _close(spark: SparkSession, args: argparse.Namespace) -> None:
    close_period(Store(spark, args.output), args.before, args.rules, args.run_id)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    table, start_query = STREAMS[args.name]
    stream_df = read_stream(
        spark, table_path(args.input, table), table, args.files_per_batch
    )
    enricher = Enricher.from_folder(spark, args.input, args.rules)
    start_query(
        stream_df, enricher, Store(spark, args.output), every=args.every
    ).awaitTermination()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    MODELS[args.name](spark, args.input, args.output, args.rules)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    options = (
        {"rules": args.rules} if "rules" in inspect.signature(report).parameters else {}
    )
    report(spark, args.input, **options).write.save(
        args.output, args.format, header=True
    )


def _load_rules(path: str) -> Rules:
    try:
        return Rules.from_settings(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, choices: dict, summary: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(
            action=action, name=name, carry_over=False, merged_master_data=False
        )
        if choices:
            sub.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(sorted(choices))
            )
        sub.add_argument("--input", required=True, help="folder of input tables")
        sub.add_argument("--output", required=True, help="folder to write to")
        sub.add_argument(
            "--rules", type=_load_rules, default=DEFAULT_RULES, help="TOML settings"
        )
        return sub

    run_cmd = add_command(
        "run", _run, JOBS, "Run a batch job and publish its tables together."
    )
    advance_cmd = add_command(
        "advance", _advance, {}, "Enrich only what newly landed deliveries affect."
    )
    advance_cmd.add_argument(
        "--landed-before", type=datetime.fromisoformat, help="by default, take all"
    )
    advance_cmd.add_argument(
        "--release", action="store_true", help="also keep the ledger up to date"
    )
    deploy_cmd = add_command(
        "deploy", _deploy, {}, "Install or refresh the SQL routines in the catalog."
    )
    deploy_cmd.add_argument("--database", default=NAMESPACE)
    for cmd in (run_cmd, advance_cmd):
        cmd.add_argument(
            "--run-id", help="a run id is published only once, so retries are safe"
        )
        carry_over_help = "go on from the published movements and aliases"
        cmd.add_argument("--carry-over", action="store_true", help=carry_over_help)
    for cmd in (run_cmd, advance_cmd, deploy_cmd):
        merged_help = "use the tables that `run deduplicate` has published"
        cmd.add_argument("--merged-master-data", action="store_true", help=merged_help)
    reconcile_cmd = add_command(
        "reconcile", _reconcile, {}, "Check that an import lost and doubled nothing."
    )
    reconcile_cmd.add_argument("import_run", help="the run id of the import")
    reconcile_cmd.add_argument(
        "--since-run", help="the run whose staging table the import went on from"
    )
    stream_cmd = add_command(
        "stream", _stream, STREAMS, "Keep published tables up to date as files land."
    )
    stream_cmd.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    add_command(
        "train", _train, MODELS, "Train a model and publish it with its scores."
    )
    report_cmd = add_command(
        "report", _report, REPORTS, "Write one result into a new folder."
    )
    report_cmd.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    correct_cmd = subparsers.add_parser(
        "correct", help="Publish the ledger entries between two runs."
    )
    correct_cmd.add_argument("old_run", help="the run whose ledger has been booked")
    correct_cmd.add_argument("new_run", help="the run whose ledger is to stand")
    correct_cmd.add_argument(
        "--output", required=True, help="folder that both runs published to"
    )
    correct_cmd.set_defaults(action=_correct, name="correct")
    close_cmd = subparsers.add_parser(
        "close", help="Settle the booked movements of a past period."
    )
    close_cmd.add_argument(
        "before", type=date.fromisoformat, help="the first date to stay open"
    )
    close_cmd.add_argument(
        "--output", required=True, help="folder that the ledger was published to"
    )
    close_cmd.add_argument(
        "--rules", type=_load_rules, default=DEFAULT_RULES, help="TOML settings"
    )
    close_cmd.add_argument(
        "--run-id", help="a run id is published only once, so retries are safe"
    )
    close_cmd.set_defaults(action=_close, name="close")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pitledger").setLevel(logging.INFO)
    args.action(build_session(f"pitledger {args.name}"), args)
