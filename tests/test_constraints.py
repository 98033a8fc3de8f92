from __future__ import annotations

import re

from tests.support import get_query_plan, collect_rows
from tillhouse.model.spec import TableSpec, code_field
from tillhouse.operators import frames
from tillhouse.operators.constraints import deduplicate_and_flag_orphans


def test_duplicates_are_counted_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    df = spark.range(3_000, numPartitions=1).selectExpr(
        "CAST(id DIV 2 AS STRING) AS code"
    )
    deduplicated_df = deduplicate_and_flag_orphans(
        df, TableSpec("codes", "A code", (code_field("code", ""),), ("code",)), {}
    )

    assert (
        re.findall(r"(HashAggregate|Exchange) \(", get_query_plan(deduplicated_df))[-1]
        == "Exchange"
    )
    assert deduplicated_df.rdd.getNumPartitions() >= 30
    assert collect_rows(deduplicated_df.groupBy("copies").count()) == [(2, 1_500)]
