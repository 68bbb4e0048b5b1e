"""Change detection for incremental loads of reports into a stored feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from cellweek.operators.features import (
    FEATURE_COLUMNS,
    drop_incomplete_rows,
    add_temporal_split,
)
from cellweek.operators.history import add_history_features
from cellweek.operators.hotspots import label_by_threshold
from cellweek.operators.joins import lookup_join
from cellweek.sources.scratch import materialize
from cellweek.spec import CELL_KEY, CELL_WEEK_KEY


def get_incidents_to_recompute(
    new_incidents: DataFrame, existing_incidents: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the new incidents plus the existing incidents in the same cell-weeks.

    A mode cannot be updated incrementally from its previous value, so each affected cell-week must be
    re-aggregated. ``profiles`` holds the cell-week profiles of the existing incidents.
    """
    changed_keys = new_incidents.select(*CELL_WEEK_KEY).distinct()
    key_sizes = profiles.select(*CELL_WEEK_KEY, col("incident_count").alias("count"))
    changed_sizes = materialize(
        key_sizes.join(changed_keys, CELL_WEEK_KEY, "left_semi")
    )
    affected_incidents = lookup_join(
        existing_incidents,
        changed_sizes.drop("count"),
        CELL_WEEK_KEY,
        "left_semi",
        spread_by="row_id",
        key_sizes=changed_sizes,
    )
    return new_incidents.unionByName(affected_incidents)


def compute_feature_upserts(
    stored_features: DataFrame | None,
    profiles: DataFrame,
    changed_keys: DataFrame,
    threshold: float | None,
) -> DataFrame:
    """Return the feature rows to upsert, each marked 'inserted' or 'updated'.

    History is recomputed only for the cells in ``changed_keys``, the cell-weeks with new reports, and differs
    only from a cell's earliest changed week onwards. In other rows only the label can change, which happens
    when the threshold crosses the row's count.
    """
    changed_cells = changed_keys.groupBy(*CELL_KEY).agg(
        F.min("week_start").alias("since")
    )
    affected_profiles = (
        profiles if stored_features is None else profiles.join(changed_cells, CELL_KEY)
    )
    with_history = add_history_features(
        label_by_threshold(affected_profiles, threshold)
    )
    recomputed = add_temporal_split(drop_incomplete_rows(with_history))
    if stored_features is None:
        return recomputed.select(*FEATURE_COLUMNS, lit("inserted").alias("change"))

    # Reports are append-only, so any change to a row also changes one of these columns.
    tracked_values = struct("incident_count", "total_previous", "hotspot")
    previous_values = stored_features.select(
        *CELL_WEEK_KEY, tracked_values.alias("before")
    )
    with_previous = recomputed.filter("week_start >= since").join(
        previous_values, CELL_WEEK_KEY, "left"
    )
    changed_rows = with_previous.filter(
        ~tracked_values.eqNullSafe(col("before"))
    ).select(
        *FEATURE_COLUMNS,
        when(isnull("before"), "inserted").otherwise("updated").alias("change")
    )
    label_changes = label_by_threshold(
        stored_features.withColumnRenamed("hotspot", "was"), threshold
    ).filter("hotspot != was")
    relabelled = label_changes.join(changed_cells, CELL_KEY, "left").filter(
        "since IS NULL OR week_start < since"
    )
    return changed_rows.unionByName(
        relabelled.select(*FEATURE_COLUMNS, lit("updated").alias("change"))
    )
