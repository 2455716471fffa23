"""The command line: ``tallyhouse --help``."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import streaming
from tallyhouse.config import BANK_CONFIG, LAYERS, ConfigError, load_config
from tallyhouse.jobs.gold import materialize_mart
from tallyhouse.jobs.refresh import REFRESHES
from tallyhouse.jobs.run import STAGES, run
from tallyhouse.jobs.summaries import (
    file_summary,
    ingest_summary,
    mart_summary,
    refine_summary,
)
from tallyhouse.operators.checks import QualityError
from tallyhouse.operators.versions import build_scd2_history
from tallyhouse.plans.feeds import column_completeness
from tallyhouse.plans.metrics import ask, round_for_display
from tallyhouse.plans.quality import mart_reconciliation
from tallyhouse.queries import REPLAYS, REPORTS
from tallyhouse.queries.quality import rule_change_impact
from tallyhouse.queries.view import StoredView
from tallyhouse.session import build_session
from tallyhouse.storage.catalog import register_views
from tallyhouse.storage.warehouse import MissingTableError, Warehouse

_STAGE_SUMMARIES = {
    "bronze": ingest_summary,
    "silver": refine_summary,
    "gold": mart_summary,
}

# Exit statuses; Python itself ends with 1 after any other error.
_EXIT_USAGE_ERROR = 2
_EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        args.command(spark, args)
    except (ConfigError, MissingTableError) as mistake:
        print(mistake, file=sys.stderr)
        return _EXIT_USAGE_ERROR
    except QualityError as failure:
        _show(failure.report)
        print(failure, file=sys.stderr)
        return _EXIT_CHECKS_FAILED
    return 0


def _run(spark: SparkSession, args: Namespace) -> None:
    """load, refine, build the marts and check them"""
    warehouse = _warehouse(spark, args, args.sources)
    report = run(
        warehouse,
        args.stages,
        gated=not args.ungated,
        rebuild=args.rebuild,
        now=args.now,
    )
    for stage, summary in _STAGE_SUMMARIES.items():
        if stage in args.stages:
            _show(summary(warehouse))
    if report is not None:
        _show(report)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """apply what changed in silver to one gold table"""
    REFRESHES[args.table](_warehouse(spark, args))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """load an incremental source's files as they land"""
    warehouse = _warehouse(spark, args)
    feed = streaming.file_feed(warehouse, warehouse.config.source(args.source))
    steps = [
        streaming.store_and_refine,
        *(streaming.GOLD_STEPS[name] for name in args.keep),
    ]
    query = streaming.follow(warehouse, args.source, [feed], steps)
    if args.every:
        query.trigger(processingTime=args.every).start().awaitTermination()
    else:
        streaming.catch_up(query)


def _report(spark: SparkSession, args: Namespace) -> None:
    """compute a report from the warehouse, or from a delivery archive"""
    _output_result(
        REPORTS[args.name](spark, args.archive or _warehouse(spark, args)), args
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """take a delivery archive through a job, in a scratch warehouse"""
    _output_result(REPLAYS[args.name](spark, args.archive), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run SQL over tables such as gold.customer_360"""
    register_views(_warehouse(spark, args))
    _output_result(spark.sql(args.query), args)


def _ask(spark: SparkSession, args: Namespace) -> None:
    """run SQL over the marts, with the named metrics as columns"""
    _output_result(round_for_display(ask(_warehouse(spark, args), args.query)), args)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """set the counts and money of the marts against those of silver"""
    _output_result(mart_reconciliation(_warehouse(spark, args)), args)


def _files(spark: SparkSession, args: Namespace) -> None:
    """show what became of the rows of each file in a source's bronze table"""
    warehouse = _warehouse(spark, args)
    _output_result(file_summary(warehouse, warehouse.config.source(args.source)), args)


def _columns(spark: SparkSession, args: Namespace) -> None:
    """show how full each column of a bronze table is, and since when"""
    _output_result(
        column_completeness(_warehouse(spark, args).read("bronze", args.source)), args
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """list every version of a source's keys, with its period of validity"""
    view = StoredView(_warehouse(spark, args))
    keys = view.config.source(args.source).primary_key
    _output_result(build_scd2_history(view.per_load(args.source), keys), args)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """list the silver rows that another configuration of a source would change"""
    proposed = load_config(args.proposed_config).source(args.source)
    _output_result(rule_change_impact(spark, _warehouse(spark, args), proposed), args)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """list the stored tables"""
    warehouse = _warehouse(spark, args)
    for layer in LAYERS:
        for group in warehouse.groups(layer).values():
            for name in group.tables:
                print(f"{layer}.{name}\tversion {group.version}")


def _warehouse(
    spark: SparkSession, args: Namespace, sources: Sequence[str] = ()
) -> Warehouse:
    paths = {"landing_path": args.landing, "warehouse_path": args.warehouse}
    config = load_config(
        args.config, **{key: path for key, path in paths.items() if path}
    )
    return Warehouse(spark, config.only(*sources) if sources else config)


def _output_result(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.save(args.output, format=args.format, header=True)
    elif args.store:
        materialize_mart(_warehouse(rows.sparkSession, args), args.store, rows)
    else:
        _show(rows, args.rows)


def _show(rows: DataFrame, limit: int = 1000) -> None:
    rows.show(limit, truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyhouse", description="A retail bank's data layers on Spark."
    )
    parser.add_argument(
        "--config", default=BANK_CONFIG, help="a .toml or .json configuration"
    )
    parser.add_argument(
        "--landing", help="the landing area, in place of the configured one"
    )
    parser.add_argument(
        "--warehouse", help="where tables are kept, in place of the configured one"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    parser.add_argument(
        "--spark-log", default="ERROR", choices=["ERROR", "WARN", "INFO"]
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    output = ArgumentParser(add_help=False)
    target = output.add_mutually_exclusive_group()
    target.add_argument("--output", help="write the whole result to this new folder")
    target.add_argument(
        "--store", help="create or replace this gold table with the whole result"
    )
    output.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    output.add_argument("--rows", type=int, default=50, help="rows to print otherwise")

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__[1:], help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    runner = add(_run)
    runner.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    runner.add_argument(
        "--sources", nargs="+", default=(), help="only these, even if disabled"
    )
    runner.add_argument(
        "--now", type=datetime.fromisoformat, help="load time of undated input"
    )
    runner.add_argument(
        "--ungated", action="store_true", help="publish marts before checking"
    )
    runner.add_argument(
        "--rebuild", action="store_true", help="refine and count every load again"
    )

    add(_refresh).add_argument("table", choices=REFRESHES)

    follower = add(_follow)
    follower.add_argument("source")
    follower.add_argument("--keep", nargs="+", choices=streaming.GOLD_STEPS, default=())
    follower.add_argument(
        "--every", help="keep running, with a batch per interval: '1 hour'"
    )

    reporter = add(_report, output)
    reporter.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    reporter.add_argument(
        "--archive", help="read this delivery archive instead of the warehouse"
    )

    replayer = add(_replay, output)
    replayer.add_argument(
        "name", choices=REPLAYS, metavar="name", help=", ".join(REPLAYS)
    )
    replayer.add_argument("archive")

    preview = add(_preview, output)
    preview.add_argument("source")
    preview.add_argument("proposed_config")

    add(_sql, output).add_argument("query")
    add(_ask, output).add_argument("query")
    add(_reconcile, output)
    add(_files, output).add_argument("source")
    add(_columns, output).add_argument("source")
    add(_history, output).add_argument("source")
    add(_tables)
    return parser
