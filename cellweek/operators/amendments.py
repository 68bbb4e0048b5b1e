"""Apply corrections, late-arriving records and withdrawals to reports and their weekly counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, when

from cellweek.operators.cleaning import clean_incidents
from cellweek.operators.frames import require_columns, union_tables
from cellweek.operators.hotspots import assign_cell_weeks
from cellweek.operators.joins import lookup_join
from cellweek.operators.ordering import get_top_k_per_group
from cellweek.operators.rules import apply_validation_rules
from cellweek.spec import CELL_WEEK_KEY, REPORT_FIELDS

AMENDMENT_COLUMNS = [
    "amendment_id",
    "report_no",
    "amended_at",
    "change_kind",
    *REPORT_FIELDS,
]


def validate_amendments(amendments_df: DataFrame) -> DataFrame:
    """Add a ``problems`` column that flags a null ``report_no`` or an unknown ``change_kind``."""
    require_columns(amendments_df, AMENDMENT_COLUMNS, "amendments")
    is_known_kind = col("change_kind").isin("upsert", "withdraw")
    rules = {
        "report_no": when(isnull("report_no"), "absent"),
        "change_kind": when(is_known_kind, None).otherwise("unknown_kind"),
    }
    return apply_validation_rules(amendments_df.select(*AMENDMENT_COLUMNS), rules)


def get_latest_amendments(valid_df: DataFrame) -> DataFrame:
    """Return the latest amendment per case. Withdrawals remain as tombstones to override late-arriving older ones."""
    latest_first = [desc("amended_at"), desc("amendment_id")]
    return get_top_k_per_group(valid_df, ["report_no"], latest_first, 1, "_rank").drop(
        "_rank"
    )


def as_records(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Project reports or amendments onto the merged table's schema."""
    require_columns(df, [id_column, "report_no", *REPORT_FIELDS], f"{origin}s")
    return df.select(
        lit(origin).alias("origin"),
        col(id_column).alias("source_id"),
        "report_no",
        *REPORT_FIELDS,
    )


def _get_upsert_records(amendments_df: DataFrame) -> DataFrame:
    return as_records(
        amendments_df.filter("change_kind = 'upsert'"), "amendment", "amendment_id"
    )


def _join_on_case(
    records_df: DataFrame, amendments_df: DataFrame, how: str
) -> DataFrame:
    case_keys_df = amendments_df.select("report_no")
    return lookup_join(
        records_df, case_keys_df, ["report_no"], how, spread_by="source_id"
    )


def apply_amendments(records_df: DataFrame, amendments_df: DataFrame) -> DataFrame:
    """Replace or delete all records of each amended case, given its latest amendment. This is idempotent."""
    return _get_upsert_records(amendments_df).unionByName(
        _join_on_case(records_df, amendments_df, "left_anti")
    )


def update_weekly_counts(
    counts_df: DataFrame, records_df: DataFrame, amendments_df: DataFrame
) -> DataFrame:
    """Incrementally update the weekly counts of ``records_df``, cleaning only inserted and deleted records."""
    deltas_df = union_tables(
        [
            _get_upsert_records(amendments_df).withColumn("incident_count", lit(1)),
            _join_on_case(records_df, amendments_df, "left_semi").withColumn(
                "incident_count", lit(-1)
            ),
        ]
    )
    cleaned_df = clean_incidents(
        deltas_df.withColumnRenamed("source_id", "row_id"), ["incident_count"]
    )
    columns = [*CELL_WEEK_KEY, "incident_count"]
    return (
        union_tables(
            [counts_df.select(*columns), assign_cell_weeks(cleaned_df).select(*columns)]
        )
        .groupBy(*CELL_WEEK_KEY)
        .agg(F.sum("incident_count").alias("incident_count"))
        .filter("incident_count > 0")
    )


def changed_cell_weeks(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the cell-weeks whose count or label differs between two snapshots, with the change type."""
    before_df, after_df = (
        df.selectExpr(
            *CELL_WEEK_KEY,
            f"incident_count AS {prefix}_count",
            f"hotspot AS {prefix}_hotspot",
        )
        for prefix, df in (("old", old_df), ("new", new_df))
    )
    value_columns = ["old_count", "new_count", "old_hotspot", "new_hotspot"]
    change_type = (
        when(col("old_count") == 0, "appeared")
        .when(col("new_count") == 0, "vanished")
        .when(col("old_count") != col("new_count"), "recounted")
        .when(col("old_hotspot") != col("new_hotspot"), "relabelled")
    )
    joined_df = before_df.join(after_df, CELL_WEEK_KEY, "full").fillna(0, value_columns)
    return joined_df.select(
        *CELL_WEEK_KEY, change_type.alias("change"), *value_columns
    ).filter(isnotnull("change"))
