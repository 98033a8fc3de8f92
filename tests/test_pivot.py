from __future__ import annotations

import pytest

from tests.support import collect_rows, session_settings
from tillhouse.errors import PivotTooWideError
from tillhouse.operators.pivot import PIVOT_MAX_VALUES_SETTING, Pivot

# Synthetic pivot values that collide or need escaping when used as column names.
CELLS = [
    ("b", "TP.HCM", 1),
    ("b", "TP.HCM", 2),
    ("a", "tp.hcm", 4),
    ("a", "row", 0),
    ("c", "x`y, z", 8),
]


@pytest.fixture
def pivot(spark):
    return Pivot.of(
        spark.createDataFrame(CELLS, "down string, across string, units long"),
        "down",
        "across",
        "units",
    )


def test_exported_pivot_is_sorted_summed_and_zero_filled(spark, pivot, tmp_path):
    cells_df = pivot.export(str(tmp_path / "wide"))

    exported_df = spark.read.parquet(str(tmp_path / "wide"))
    assert exported_df.columns == ["row", "TP.HCM", "row (2)", "tp.hcm (2)", "x`y, z"]
    assert [field.metadata["label"] for field in exported_df.schema[1:]] == [
        "TP.HCM",
        "row",
        "tp.hcm",
        "x`y, z",
    ]
    assert collect_rows(exported_df) == [
        ("a", 0, 0, 4, 0),
        ("b", 3, 0, 0, 0),
        ("c", 0, 0, 0, 8),
    ]
    assert cells_df.count() == 12
    assert set(collect_rows(pivot.sparse())) <= set(collect_rows(cells_df))


def test_selecting_pivot_values_preserves_all_rows(pivot):
    wide_df = pivot.wide(["unseen", "TP.HCM"]).ordered()
    assert wide_df.columns == ["row", "TP.HCM", "unseen"]
    assert collect_rows(wide_df) == [("a", 0, 0), ("b", 3, 0), ("c", 0, 0)]


def test_wide_pivot_supports_pagination(pivot):
    page = pivot.wide().page(2, 2).to_dict()
    assert page["rows"] == [
        {"row": "c", "TP.HCM": 0, "row (2)": 0, "tp.hcm (2)": 0, "x`y, z": 8}
    ]


def test_exceeding_max_pivot_values_rejects_wide_format_but_allows_sparse(spark, pivot):
    with session_settings(spark, {PIVOT_MAX_VALUES_SETTING: "3"}):
        with pytest.raises(PivotTooWideError):
            pivot.wide()
        assert pivot.sparse().count() == 4
