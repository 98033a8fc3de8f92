"""Apply a Python function to a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Results use far more memory as Python objects than in Arrow, so they are converted in small batches.
TEXTS_PER_BATCH = 64


def apply_text_udf(
    func: Callable[[str], object], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to each text as an Arrow UDF, passing nulls as empty strings. `return_type` is a DDL type string."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, TEXTS_PER_BATCH).to_pylist()
            for start in range(0, len(texts) or 1, TEXTS_PER_BATCH)
        )
        return pa.concat_arrays(
            [
                pa.array([func(text or "") for text in batch], arrow_type)
                for batch in batches
            ]
        )

    return F.arrow_udf(apply, data_type)(text)
