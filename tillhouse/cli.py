"""Command-line interface. See `python -m tillhouse --help`."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import WarehouseError
from tillhouse.jobs import discover_jobs
from tillhouse.model.dimensional import FACTS, WAREHOUSE_TABLES
from tillhouse.operators.paging import DEFAULT_PAGE_SIZE, Page
from tillhouse.plans.build import STAGES, build_warehouse
from tillhouse.plans.cubes import refresh_cubes
from tillhouse.plans.loads import fill_calendar
from tillhouse.plans.migration import migrate_customer_dimension
from tillhouse.plans.summaries import audit_tables, compute_table_totals
from tillhouse.reports import explorers
from tillhouse.reports.navigation import DEFAULT_LEVEL, DEFAULT_OPERATION, LEVELS
from tillhouse.reports.questions import (
    OPERATIONS,
    QUESTIONS,
    Filters,
    answer_question,
    build_dashboard_report,
)
from tillhouse.session import open_session
from tillhouse.sources import demo
from tillhouse.sources.databases import Database, read_databases
from tillhouse.sources.extracts import Extracts
from tillhouse.star.tables import build_start_month_filter
from tillhouse.star.warehouse import Warehouse
from tillhouse.streaming.feeds import update_warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On `WarehouseError` or `ValueError`, print the error and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(open_session(args.cores), args)
    except (WarehouseError, ValueError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the nine source tables from the two databases into a new folder."""
    db_config = json.loads(Path(args.databases).read_text(encoding="utf-8"))
    tables = read_databases(
        spark, Database(**db_config["sales"]), Database(**db_config["customers"])
    )
    Extracts.write(spark, tables, args.extracts)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a warehouse, or bring it up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    sources = Extracts(spark, args.extracts) if args.extracts else None
    options = {
        "strict": args.strict,
        "upsert_cubes": args.upsert_cubes,
        "require_integration": not args.no_layer,
    }
    build_warehouse(warehouse, sources, args.stages, **options)
    _show_totals(warehouse)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load order lines and stock counts from files added since the last update."""
    update_warehouse(Warehouse(spark, args.warehouse), Extracts(spark, args.extracts))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the cubes from the stored facts."""
    refresh_cubes(Warehouse(spark, args.warehouse))


def _demo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a new warehouse from synthetic data."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.built_tables():
        raise WarehouseError(
            f"{warehouse.folder} holds a warehouse already; invented data needs a folder of its own"
        )
    build_warehouse(
        warehouse,
        demo.DemoChain(**_get_dataclass_kwargs(demo.DemoChain, args)).sources(spark),
    )
    fill_calendar(warehouse, demo.FIRST_DAY, demo.LAST_DAY)
    _show_totals(warehouse)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a page of the answer to a business question, as JSON."""
    star = Warehouse(spark, args.warehouse).star()
    filters = Filters(**_get_dataclass_kwargs(Filters, args))
    view_options = {
        "operation": args.operation,
        "level": args.level,
        "path": args.path,
        "products": args.products,
    }
    _print_page(
        answer_question(
            star,
            args.question,
            filters,
            **view_options,
            page=args.page,
            page_size=args.page_size,
        )
    )


def _drill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a page of the dashboard report for questions 10 to 14, as JSON."""
    star = Warehouse(spark, args.warehouse).star()
    filters = Filters(**_get_dataclass_kwargs(Filters, args))
    _print_page(
        build_dashboard_report(star, args.question, filters, path=args.path).page(
            args.page, args.page_size
        )
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a page of the sales or the inventory explorer, as JSON."""
    star = Warehouse(spark, args.warehouse).star()
    search_terms = {"city": args.city, "product": args.product}
    if args.subject == "sales" and args.pivot:
        report = explorers.pivot_sales(
            star, **search_terms, customer=args.customer
        ).wide()
    elif args.subject == "sales":
        report = explorers.explore_sales(
            star, args.level, **search_terms, customer=args.customer
        )
    elif args.pivot:
        report = explorers.pivot_inventory(star, **search_terms).wide()
    else:
        report = explorers.explore_inventory(star, **search_terms)
    _print_page(report.page(args.page, args.page_size))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the stored rows that violate a key, foreign key or value constraint."""
    warehouse = Warehouse(spark, args.warehouse)
    audit_tables(warehouse, warehouse.built_tables() or WAREHOUSE_TABLES).show(
        truncate=False
    )


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rename the legacy columns of the customer dimension."""
    print(
        "renamed"
        if migrate_customer_dimension(Warehouse(spark, args.warehouse))
        else "unchanged"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files; for fact tables, optionally only in recent months."""
    spec = next(spec for spec in WAREHOUSE_TABLES if spec.name == args.table)
    partition_filter = (
        build_start_month_filter(args.since) if args.since and spec in FACTS else None
    )
    Warehouse(spark, args.warehouse).table(spec).compact(partition_filter)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that are no longer needed."""
    for path in Warehouse(spark, args.warehouse).obsolete_paths():
        print(path)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of extracts."""
    _write_or_show(discover_jobs()[args.job](spark, args.extracts), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the stored tables with Spark SQL."""
    _write_or_show(
        Warehouse(spark, args.warehouse).sql(args.statement, **dict(args.bind)),
        args.output,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse and its reports."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="command")
    )
    _add_maintenance_commands(add_command)
    _add_report_commands(add_command)
    return parser


def _add_maintenance_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    _add_dataclass_arguments(add_command(_demo, "warehouse"), demo.DemoChain)

    extract_parser = add_command(_extract, "extracts")
    extract_parser.add_argument(
        "--databases",
        required=True,
        help="JSON file with the url and properties of both databases",
    )

    build_parser = add_command(_build, "warehouse")
    build_parser.add_argument(
        "--extracts", help="folder of the extracts; needed for the stage 'integrate'"
    )
    build_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    build_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at any broken rule instead of quarantining rows",
    )
    build_parser.add_argument(
        "--upsert-cubes",
        action="store_true",
        help="keep cube cells that have lost their facts",
    )
    build_parser.add_argument(
        "--no-layer",
        action="store_true",
        help="create the tables even without an integration layer",
    )

    add_command(_update, "warehouse").add_argument(
        "--extracts", required=True, help="folder of the extracts"
    )
    add_command(_refresh, "warehouse")

    compact_parser = add_command(_compact, "warehouse")
    compact_parser.add_argument(
        "table", choices=[spec.name for spec in WAREHOUSE_TABLES]
    )
    compact_parser.add_argument(
        "--since",
        type=datetime.date.fromisoformat,
        help="leave earlier months as they are",
    )

    add_command(_audit, "warehouse")
    add_command(_migrate, "warehouse")
    add_command(_obsolete, "warehouse")


def _add_report_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    ask_parser = add_command(_ask, "warehouse", QUESTIONS)
    drill_parser = add_command(_drill, "warehouse")
    ask_parser.add_argument(
        "--operation", choices=OPERATIONS, default=DEFAULT_OPERATION
    )
    ask_parser.add_argument("--level", choices=LEVELS, default=DEFAULT_LEVEL)
    ask_parser.add_argument(
        "--products",
        nargs="+",
        help="columns of a stock pivot; without them it comes as its cells",
    )
    for question_parser in (ask_parser, drill_parser):
        question_parser.add_argument("question", type=int)
        question_parser.add_argument(
            "--path",
            type=int,
            nargs="+",
            default=(),
            help="a year, or a year and a month",
        )
        _add_dataclass_arguments(question_parser, Filters)

    explore_parser = add_command(_explore, "warehouse")
    explore_parser.add_argument("subject", choices=("sales", "inventory"))
    explore_parser.add_argument("--level", choices=LEVELS, default="year")
    explore_parser.add_argument(
        "--pivot", action="store_true", help="show products by cities"
    )
    for search_flag in ("--city", "--product", "--customer"):
        explore_parser.add_argument(search_flag, default="")

    for paged_parser in (ask_parser, drill_parser, explore_parser):
        paged_parser.add_argument("--page", type=int, default=1)
        paged_parser.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)

    run_parser = add_command(
        _run, "extracts", {name: job.__doc__ for name, job in discover_jobs().items()}
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    sql_parser = add_command(_sql, "warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="value of :NAME",
    )
    for unpaged_parser in (run_parser, sql_parser):
        unpaged_parser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; else its start is printed",
        )


def _add_command(
    commands, run: Callable, folder: str, glossary: Mapping | None = None
) -> argparse.ArgumentParser:
    """Add a subcommand whose name and help text come from the handler `run` and whose first argument is a folder."""
    subparser = commands.add_parser(
        run.__name__.lstrip("_"),
        help=run.__doc__,
        description=run.__doc__,
        epilog="\n".join(
            f"  {name}: {description}" for name, description in (glossary or {}).items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(run=run)
    subparser.add_argument(folder, help=f"folder of the {folder}")
    return subparser


def _add_dataclass_arguments(
    parser: argparse.ArgumentParser, options_cls: type
) -> None:
    for field in dataclasses.fields(options_cls):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )


def _get_dataclass_kwargs(options_cls: type, args: argparse.Namespace) -> dict:
    return {
        field.name: getattr(args, field.name)
        for field in dataclasses.fields(options_cls)
    }


def _print_page(page: Page) -> None:
    print(json.dumps(page.to_dict(), default=str, ensure_ascii=False, indent=2))


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _show_totals(warehouse: Warehouse) -> None:
    if built_tables := warehouse.built_tables():
        compute_table_totals(warehouse, built_tables).show(truncate=False)
