"""Ingestion jobs that load delivered report files and clean the raw table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellweek.operators import cleaning, file_profiles
from cellweek.operators.deliveries import LINE_KEYS, parse_deliveries
from cellweek.plans import derived
from cellweek.plans.lineage import CLEAN, Lineage
from cellweek.session import run_concurrently
from cellweek.sources.csv_files import read_csv, read_delivery_lines
from cellweek.sources.inputs import read_reports, read_table
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Workspace
from cellweek.spec import REPORT_FIELDS


def _read_input_lines(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    return (
        read_table(spark, data_dir, "report_file_lines")
        if files is None
        else read_delivery_lines(spark, files)
    )


def ingest_report_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load CSV deliveries into a raw table, mapping columns by header and quarantining invalid lines and files.

    Lines are read from ``report_file_lines``, or from the ``files`` directory if given. Lines stored by an
    earlier run are not written again. Returns every data line with its status.
    """
    parsed_df = materialize(parse_deliveries(_read_input_lines(spark, data_dir, files)))
    workspace = Workspace(spark, out_dir)
    tables = {
        "delivered_reports": parsed_df.filter("status = 'ok'").select(
            *LINE_KEYS, *REPORT_FIELDS
        ),
        "quarantined_lines": parsed_df.filter("status != 'ok'").select(
            *LINE_KEYS, "status", "line_text"
        ),
    }
    run_concurrently(
        spark,
        [
            partial(workspace.table(name, LINE_KEYS).append_new, tables[name])
            for name in tables
        ],
    )
    return parsed_df.drop("line_text")


def clean_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the raw reports as a typed table, dropping rows without valid coordinates."""
    workspace = Workspace(spark, out_dir)
    input_version = Lineage(workspace, data_dir).stamp(CLEAN)
    raw_df = read_reports(spark, data_dir)
    clean_df = workspace.table("clean_incidents").replace(
        cleaning.clean_incidents(raw_df), batch=input_version
    )
    input_count = raw_df.count()
    output_count = clean_df.count()
    workspace.report(
        "cleaning",
        {
            "rows_read": input_count,
            "rows_kept": output_count,
            "rows_removed": input_count - output_count,
        },
    )
    return clean_df


def stage_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned reports as CSV for tools without Parquet support, and return the rows read back."""
    clean_df = derived.incidents(spark, data_dir)
    return read_csv(
        spark,
        Workspace(spark, out_dir).export_csv("clean_incidents", clean_df),
        clean_df.schema,
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the data dropped and retained by cleaning, to help detect a bad export."""
    return cleaning.cleaning_report(
        read_reports(spark, data_dir), derived.incidents(spark, data_dir)
    )


def profile_report_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Infer types and profile every column of CSV deliveries before ingestion, accepting any header.

    Lines are read from ``report_file_lines``, or from the ``files`` directory if given. Unreadable files and
    skipped lines are recorded in a per-file audit table.
    """
    workspace = Workspace(spark, out_dir)
    value_counts = materialize(
        file_profiles.count_field_values(_read_input_lines(spark, data_dir, files))
    )
    workspace.table("file_audit").replace(file_profiles.file_audit(value_counts))
    return workspace.table("file_profiles").replace(
        file_profiles.profile_file_columns(value_counts)
    )
