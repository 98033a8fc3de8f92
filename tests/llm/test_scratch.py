from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from tillhouse.llm.scratch import (
    SHUFFLE_CLEANUP,
    scratch_tables,
    materialize_to_scratch,
)


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_removes_intermediate_tables_but_preserves_results_and_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    with scratch_tables(spark) as materialize:
        intermediate_df = materialize(spark.range(5).repartition(2))
        result_df = materialize_to_scratch(intermediate_df)
        assert get_table_dir(intermediate_df).is_dir()

    assert not get_table_dir(intermediate_df).exists()
    assert result_df.count() == 5
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_setting
