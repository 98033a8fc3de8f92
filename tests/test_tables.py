from __future__ import annotations

import shutil
from dataclasses import replace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tests.support import SimulatedJobFailure, collect_rows, stopping_while_writing
from tillhouse.errors import MissingTableError
from tillhouse.model.spec import Field, TableSpec, text
from tillhouse.operators.frames import literal_frame
from tillhouse.sources.table import StoredTable

NOTES_SPEC = TableSpec(
    "notes",
    "A note",
    (
        Field("number", IntegerType(), ""),
        text("note", None, "", nullable=True),
        Field("year", IntegerType(), ""),
    ),
    key=("number",),
)
PARTITIONED_NOTES_SPEC = replace(NOTES_SPEC, partitioned_by=("year",))
INITIAL_ROWS = [(1, "a", 2023), (2, "b", 2024), (3, None, 2024)]


@pytest.fixture
def notes(spark):
    return lambda *rows: literal_frame(spark, rows, NOTES_SPEC.schema)


@pytest.fixture(
    params=[NOTES_SPEC, PARTITIONED_NOTES_SPEC], ids=["flat", "partitioned"]
)
def table(request, spark, tmp_path, notes):
    stored_table = StoredTable(spark, str(tmp_path), request.param)
    stored_table.append(notes(*INITIAL_ROWS))
    return stored_table


def read_sorted_rows(table):
    return sorted(collect_rows(table.read()))


def test_read_raises_until_table_is_created(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), NOTES_SPEC)
    with pytest.raises(MissingTableError):
        table.read()
    table.create()
    assert (table.read().schema, read_sorted_rows(table)) == (NOTES_SPEC.schema, [])


def test_create_preserves_existing_rows(table):
    table.create()
    assert read_sorted_rows(table) == INITIAL_ROWS


def test_insert_absent_never_updates(table, notes):
    for _ in range(2):
        table.insert_absent(notes((2, "changed", 2024), (4, "d", 2024)))
    assert read_sorted_rows(table) == [*INITIAL_ROWS, (4, "d", 2024)]


def test_upsert_updates_and_inserts_without_deleting(table, notes):
    table.append(notes((4, "d", 2024)))
    table.upsert(notes((2, None, 2024), (5, "e", 2025)))
    table.upsert(notes())
    assert read_sorted_rows(table) == [
        (1, "a", 2023),
        (2, None, 2024),
        (3, None, 2024),
        (4, "d", 2024),
        (5, "e", 2025),
    ]


@pytest.mark.parametrize("table", [PARTITIONED_NOTES_SPEC], indirect=True)
def test_upsert_rewrites_only_affected_partitions(table, notes):
    files_before = set(table.read().inputFiles())
    table.upsert(notes((2, "changed", 2024)))
    assert files_before & set(table.read().inputFiles()) == {
        file for file in files_before if "year=2023" in file
    }


def test_replace_where_keeps_rows_when_predicate_is_null(table, notes):
    table.replace_where(F.col("note") < "z", notes((9, "i", 2024)))
    assert read_sorted_rows(table) == [(3, None, 2024), (9, "i", 2024)]


def test_read_snapshot_is_isolated_from_later_replace(table, notes):
    snapshot_df = table.read()
    table.replace(notes())
    assert (sorted(collect_rows(snapshot_df)), read_sorted_rows(table)) == (
        INITIAL_ROWS,
        [],
    )


@pytest.mark.parametrize(
    "change", [StoredTable.replace, StoredTable.append, StoredTable.upsert]
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, notes, change):
    with stopping_while_writing("notes"):
        change(table, notes((7, "g", 2024)))
    assert read_sorted_rows(table) == INITIAL_ROWS
    change(table, notes((7, "g", 2024)))
    assert read_sorted_rows(table).count((7, "g", 2024)) == 1


def test_obsolete_paths_are_safe_to_delete(table, notes):
    table.append(notes((4, "d", 2024)))
    assert table.folder.obsolete_paths() == []

    table.compact()
    assert len(table.folder.obsolete_paths()) == 2
    for path in table.folder.obsolete_paths():
        shutil.rmtree(path)
    assert read_sorted_rows(table) == [*INITIAL_ROWS, (4, "d", 2024)]


def test_replace_where_can_empty_a_partition(table, notes):
    table.replace_where(F.col("number") > 1, notes())
    assert read_sorted_rows(table) == INITIAL_ROWS[:1]
    table.replace_where(F.lit(True), notes())
    assert read_sorted_rows(table) == []


@pytest.mark.parametrize("table", [PARTITIONED_NOTES_SPEC], indirect=True)
def test_partial_compaction_marks_only_fully_superseded_writes_obsolete(table, notes):
    table.append(notes((4, "d", 2024)))
    for _ in range(2):
        table.compact(F.col("year") >= 2024)

    assert len(table.read().inputFiles()) == 2
    assert [path.rpartition("=")[2] for path in table.folder.obsolete_paths()] == [
        "00000002",
        "00000003",
    ]
    for path in table.folder.obsolete_paths():
        shutil.rmtree(path)
    assert read_sorted_rows(table) == [*INITIAL_ROWS, (4, "d", 2024)]


def test_file_listing_cost_does_not_grow_with_write_count(table, notes):
    def measure_listing_cost():
        with mock.patch.object(
            table.folder, "_files", mock.Mock(wraps=table.folder._files)
        ) as filesystem_spy:
            input_dirs = {file.rpartition("/")[0] for file in table.read().inputFiles()}
        return len(filesystem_spy.method_calls), len(input_dirs)

    initial_cost = measure_listing_cost()
    for number in range(10, 16):
        table.upsert(notes((1, str(number), 2023)))
        table.append(notes((number, "more", 2024)))
    assert measure_listing_cost() == initial_cost
    assert len(read_sorted_rows(table)) == 9


def test_single_query_can_read_two_snapshots(table, notes):
    snapshot_df = table.read()
    table.append(notes((4, "d", 2024)))
    count_dfs = [df.groupBy().count() for df in (snapshot_df, table.read())]
    assert collect_rows(count_dfs[0].union(count_dfs[1])) == [(3,), (4,)]


def test_retry_completes_append_that_failed_during_file_move(table, notes):
    new_rows = [(4, "d", 2024), (5, "e", 2025)]
    with mock.patch.object(
        table.folder, "move_data_files", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        table.insert_absent(notes(*new_rows))
    table.insert_absent(notes(*new_rows))
    assert read_sorted_rows(table) == INITIAL_ROWS + new_rows


def test_files_are_compressed_with_zstandard(table, tmp_path):
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("part-*.parquet")
    }
    assert codecs == {"ZSTD"}
