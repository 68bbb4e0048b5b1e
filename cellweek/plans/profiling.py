"""Exact and approximate profiling jobs for assessing the data quality of the raw export."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellweek.operators import profiling, sketches
from cellweek.plans import derived
from cellweek.session import run_concurrently
from cellweek.sources.inputs import read_reports
from cellweek.sources.workspace import Workspace
from cellweek.spec import REPORT_FIELDS

NUMERIC_FIELDS = (
    "time_occ",
    "area",
    "district",
    "category_code",
    "victim_age",
    "lat",
    "lon",
)


def _filter_existing_columns(names: Sequence[str], df: DataFrame) -> list[str]:
    return [name for name in names if name in df.columns]


def inspect_raw_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, infer: bool = False
) -> DataFrame:
    """Profile a new export before downstream processing and return one row per column.

    Also saves the first rows, duplicate counts, numeric statistics and date parsing audit. With
    ``infer``, string columns that contain only numbers are cast and profiled as numeric.
    """
    raw_df = read_reports(spark, data_dir)
    typed_df = profiling.infer_types(raw_df) if infer else raw_df
    numeric_columns = [
        name
        for name, dtype in raw_df.dtypes
        if name in NUMERIC_FIELDS or (name, dtype) not in typed_df.dtypes
    ]
    sections = {
        "columns": lambda: profiling.profile_columns(typed_df),
        "numbers": lambda: profiling.describe_numeric(raw_df, numeric_columns),
        "duplicates": lambda: profiling.count_duplicate_rows(raw_df),
        "dates": lambda: profiling.audit_date_parsing(raw_df),
        "first_rows": lambda: profiling.get_head_or_tail(raw_df, "first"),
    }
    workspace = Workspace(spark, out_dir)

    def save_section(name: str) -> DataFrame:
        return workspace.table(f"raw_profile/{name}").replace(sections[name]())

    return run_concurrently(spark, [partial(save_section, name) for name in sections])[
        0
    ]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type and completeness, in one pass and without shuffling values."""
    return profiling.summarize_table(read_reports(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column after cleaning."""
    overview_df = profiling.summarize_table(derived.incidents(spark, data_dir))
    return overview_df.select("column_name", "missing_count")


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value count, distinct count and most frequent value of each raw string column."""
    return profiling.describe_categorical(read_reports(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each string column after cleaning."""
    stats_df = profiling.describe_categorical(derived.incidents(spark, data_dir))
    return stats_df.select("column_name", "distinct_count")


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last rows of the export to help detect truncated or misaligned files."""
    raw_df = read_reports(spark, data_dir)
    preview_columns = _filter_existing_columns(
        ["row_id", "report_no", *REPORT_FIELDS], raw_df
    )
    return profiling.preview_rows(raw_df.select(*preview_columns), rows)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates in the export. Cleaning keeps them, so downstream counts include them."""
    return profiling.count_duplicate_rows(read_reports(spark, data_dir))


def describe_numeric(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Compute exact summary statistics for the raw numeric fields to reveal placeholder values and outliers."""
    raw_df = read_reports(spark, data_dir)
    return profiling.describe_numeric(raw_df, _filter_existing_columns(fields, raw_df))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports with no parsable date, which weekly counts exclude, and return the date range of the rest."""
    return profiling.audit_date_parsing(read_reports(spark, data_dir))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the reporting delay in days by year and area. Recent weeks are undercounted because of this lag."""
    return profiling.compute_reporting_delay(
        derived.load_incidents_with_cell_week(spark, data_dir, ["received_at"])
    )


def approx_describe_numeric(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = NUMERIC_FIELDS,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of the raw numeric fields in one pass, for tables too large to sort."""
    raw_df = read_reports(spark, data_dir)
    return sketches.approx_percentiles(
        raw_df, _filter_existing_columns(fields, raw_df), percentiles
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cases, locations and cell-weeks, per year and overall."""
    return sketches.approx_distinct_counts(
        derived.load_incidents_with_cell_week(spark, data_dir, ["report_no"])
    )


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that account for at least 0.05% of all reports, usually a police station's address."""
    return sketches.approx_frequent_locations(derived.incidents(spark, data_dir))
