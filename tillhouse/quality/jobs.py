"""Entry points that each run one data quality check on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.operational import SOURCE_TABLES
from tillhouse.quality import audits
from tillhouse.quality.intake import find_field_violations, coerce_with_defaults
from tillhouse.quality.profiles import column_profiles
from tillhouse.sources.extracts import Extracts


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in order lines, stock counts and submissions, and whether their values conflict."""
    return audits.find_duplicate_source_keys(Extracts(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values with no parent row, across all eleven foreign keys."""
    return audits.find_foreign_key_violations(Extracts(spark, data_dir))


def check_domain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted fields that are missing, have an invalid length or format, or are out of range."""
    return find_field_violations(Extracts(spark, data_dir)["order_intake"])


def coerce_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submissions, with 0 for unparseable numbers and '' for missing codes."""
    return coerce_with_defaults(Extracts(spark, data_dir)["order_intake"])


def reconcile_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales totals between the source, the product cube and the city cubes."""
    return audits.reconcile_sales(Extracts(spark, data_dir))


def check_first_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an order dated before their recorded first order date."""
    return audits.find_invalid_first_order_dates(Extracts(spark, data_dir))


def find_ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that were later resubmitted with different values, and the difference in amount."""
    return audits.find_unapplied_corrections(Extracts(spark, data_dir))


def late_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving order lines by months of delay, showing how long monthly totals keep changing."""
    return audits.profile_late_lines(Extracts(spark, data_dir))


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's row count, null count and control total, to verify an extract against its source."""
    return column_profiles(Extracts(spark, data_dir), SOURCE_TABLES)
