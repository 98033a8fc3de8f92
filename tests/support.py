"""Helpers for building test input and comparing results."""

from __future__ import annotations

import datetime
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.model.operational import INPUT_TABLES
from tillhouse.plain_sql import with_shared_ctes
from tillhouse.sources.table import StoredTable

Tables = Mapping[str, Sequence[tuple]]

PARSERS_BY_TYPE = {
    "date": datetime.date.fromisoformat,
    "timestamp_ntz": datetime.datetime.fromisoformat,
    "decimal": Decimal,
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def append_extract_file(folder: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append one Parquet file to an extract. Pass dates and timestamps as ISO strings, decimals as strings or integers."""
    spec, rows = INPUT_TABLES[table], list(rows)
    columns = {}
    for index, field in enumerate(spec.fields):
        parse = PARSERS_BY_TYPE.get(field.type.typeName(), lambda value: value)
        columns[field.name] = [
            None if row[index] is None else parse(row[index]) for row in rows
        ]
    table_folder = Path(folder) / f"{table}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    file_path = table_folder / f"part-{len(list(table_folder.iterdir())):04d}.parquet"
    pq.write_table(pa.table(columns, to_arrow_schema(spec.schema)), file_path)


def write_extracts(folder: Path, tables: Tables) -> str:
    """Write an extract for every input table. Tables missing from `tables` are written empty."""
    for table in INPUT_TABLES:
        append_extract_file(folder, table, tables.get(table, ()))
    return str(folder)


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table
    ]
    return list(zip(*columns))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def run_duckdb_query(folder: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(folder: str | Path, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared CTEs, such as `sales`."""
    return arrow_to_tuples(run_duckdb_query(folder, with_shared_ctes(query)))


def get_query_plan(df: DataFrame) -> str:
    with mock.patch("builtins.print") as mock_print:
        df.explain("formatted")
    return mock_print.call_args.args[0]


@contextmanager
def stopping_while_writing(table: str) -> Iterator[None]:
    """Inject and expect a failure during a write to `table`, leaving the files on disk but uncommitted."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if table in Path(path).parts[-2:]:
            raise SimulatedJobFailure("stopped for the test")

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


@contextmanager
def shuffles_before_writing(table: str) -> Iterator[list[str]]:
    """Capture the input columns of each shuffle planned by the block's writes to `table`, one string per shuffle."""
    shuffles, original_write = [], StoredTable._write

    def write_spy(stored_table: StoredTable, df: DataFrame, *args, **kwargs) -> None:
        if stored_table.spec.name == table:
            shuffles.extend(get_shuffled_columns(df))
        original_write(stored_table, df, *args, **kwargs)

    with mock.patch.object(StoredTable, "_write", write_spy):
        yield shuffles


@contextmanager
def plans_of_actions(spark: SparkSession, *actions: str) -> Iterator[list[str]]:
    """Capture the query plan of each DataFrame on which the block calls one of the methods named in `actions`."""
    plans, df_class = [], type(spark.range(0))

    def make_spy(action):
        def action_spy(df: DataFrame, *args, **kwargs):
            plans.append(df._jdf.queryExecution().simpleString())
            return action(df, *args, **kwargs)

        return action_spy

    with mock.patch.multiple(
        df_class, **{name: make_spy(getattr(df_class, name)) for name in actions}
    ):
        yield plans


def get_shuffled_columns(df: DataFrame) -> list[str]:
    return re.findall(r"\) Exchange\nInput (.*)", get_query_plan(df))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield spark
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
