from __future__ import annotations

import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import collect_rows
from tillhouse.model.operational import SOURCE_TABLES
from tillhouse.quality.jobs import profile_sources

EPOCH = datetime.datetime(1970, 1, 1)


def as_number(value):
    match value:
        case str():
            return len(value.encode())
        case datetime.datetime():
            return (value - EPOCH) // datetime.timedelta(microseconds=1)
        case datetime.date():
            return (value - EPOCH.date()).days
    return value or 0


def test_profiles_match_brute_force(spark, awkward_dir):
    expected = []
    for spec in SOURCE_TABLES:
        table = pq.read_table(Path(awkward_dir) / f"{spec.name}.parquet")
        for field, column in zip(spec.fields, table.columns):
            checksum = sum(map(as_number, column.to_pylist()))
            expected.append(
                (
                    spec.name,
                    field.name,
                    field.type.simpleString(),
                    len(column),
                    column.null_count,
                    checksum,
                )
            )

    assert sorted(collect_rows(profile_sources(spark, awkward_dir))) == sorted(expected)
