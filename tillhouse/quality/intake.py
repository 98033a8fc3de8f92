"""Validation rules for submitted order lines, whose fields arrive as raw strings. Values are not trimmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import PRICE_TYPE
from tillhouse.functions.parsing import is_full_match, parse_date, parse_number
from tillhouse.model.operational import ORDER_INTAKE
from tillhouse.model.spec import CODE_LENGTH, TableSpec, text

CODE_FIELDS = ("order_code", "customer_code", "product_code")
QUANTITY_FORMAT = "-?[0-9]{1,9}"
PRICE_FORMAT = "-?[0-9]{1,16}(?:[.][0-9]{1,2})?"
FIELD_TYPES = {"order_date": "date", "quantity": "int", "unit_price": PRICE_TYPE}

INTAKE_QUARANTINE = TableSpec(
    "intake_quarantine",
    "A rejected submission, as it was sent",
    (
        *ORDER_INTAKE.fields,
        text("reject_reason", None, "Each faulty field and the rule that it breaks"),
    ),
    key=ORDER_INTAKE.key,
)


def broken_rules() -> dict[str, Column]:
    """Map each field to a column with its first violated rule: 'missing', 'length', 'format', 'range', or null."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    rules = {
        name: {"length": ~F.length(name).between(1, CODE_LENGTH)}
        for name in CODE_FIELDS
    }
    rules["order_date"] = {"format": parse_date(F.col("order_date")).isNull()}
    rules["quantity"] = {
        "format": ~is_full_match(quantity, QUANTITY_FORMAT),
        "range": quantity.try_cast("int") <= 0,
    }
    rules["unit_price"] = {
        "format": ~is_full_match(price, PRICE_FORMAT),
        "range": price.startswith("-"),
    }
    return {
        name: F.coalesce(
            F.when(F.isnull(name), "missing"),
            *[F.when(is_violated, rule) for rule, is_violated in field_rules.items()],
        )
        for name, field_rules in rules.items()
    }


def find_field_violations(intake: DataFrame) -> DataFrame:
    """Return one row per invalid field per submission, computed in a single pass."""
    violations = [
        F.struct(
            F.lit(name).alias("column_name"),
            rule.alias("rule"),
            F.col(name).alias("bad_value"),
        )
        for name, rule in broken_rules().items()
    ]
    return intake.select("intake_id", F.inline(F.array(*violations))).filter(
        F.col("rule").isNotNull()
    )


def validate_intake(
    intake: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a `reject_reason` column to batch or streaming submissions. It is null for valid rows."""
    violations = broken_rules()
    for column, parent_df in {
        "customer_code": customers,
        "product_code": products,
    }.items():
        intake = intake.join(
            parent_df.select(column, F.lit(True).alias(f"has_{column}")), column, "left"
        )
        violations[column] = F.when(
            F.isnull(f"has_{column}"), F.coalesce(violations[column], F.lit("unknown"))
        )
    reject_reason = F.concat_ws(
        "; ", *[F.concat(F.lit(f"{name}: "), rule) for name, rule in violations.items()]
    )
    return intake.select(
        *ORDER_INTAKE.columns, F.nullif(reject_reason, F.lit("")).alias("reject_reason")
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid submissions, with date and numeric fields cast to their target types."""
    typed_columns = {
        name: F.col(name).try_cast(data_type) for name, data_type in FIELD_TYPES.items()
    }
    return (
        validated_df.filter(F.col("reject_reason").isNull())
        .withColumns(typed_columns)
        .drop("reject_reason")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reject_reason").isNotNull())


def coerce_with_defaults(intake: DataFrame) -> DataFrame:
    """Coerce all submissions for safe aggregation: unparseable numbers become 0 and null codes become ''."""
    codes = [F.coalesce(name, F.lit("")).alias(name) for name in CODE_FIELDS]
    numbers = [
        F.coalesce(parse_number(F.col(name)), F.lit(0.0)).alias(name)
        for name in ("quantity", "unit_price")
    ]
    return intake.select("intake_id", *codes, *numbers)
