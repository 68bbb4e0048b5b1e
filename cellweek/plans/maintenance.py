"""Incremental jobs that apply amendments and late-arriving reports to stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from cellweek.errors import ValidationError
from cellweek.operators import amendments, cleaning, hotspots, increments
from cellweek.operators.features import (
    CROWD_SAMPLE,
    FEATURE_COLUMNS,
    PROFILE_SOURCE_COLUMNS,
    build_cell_week_profiles,
    find_skewed_cell_weeks,
)
from cellweek.operators.frames import require_columns
from cellweek.operators.rules import get_invalid_rows, get_valid_rows
from cellweek.plans import derived
from cellweek.sources.inputs import (
    get_files_version,
    read_reports,
    read_table,
    get_reports_version,
    create_small_dataframe,
)
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import PARTITION_BY_MONTH, Table, Workspace
from cellweek.spec import CELL_WEEK_KEY, REPORT_FIELDS, SEED


def record_amendments(workspace: Workspace, data_dir: str) -> Table:
    """Merge valid amendments into the decisions table, unless the files are unchanged since the last merge."""
    incoming_df = read_table(workspace.spark, data_dir, "report_amendments")
    amendments_version = get_files_version(
        workspace.spark, f"{data_dir}/report_amendments.parquet"
    )
    decisions_table = workspace.table("amendment_decisions")
    if decisions_table.batches()[-1:] != [amendments_version]:
        validated_df = amendments.validate_amendments(incoming_df)
        workspace.table("refused_amendments", ["amendment_id"]).append_new(
            get_invalid_rows(validated_df).distinct()
        )
        candidates = get_valid_rows(validated_df)
        if decisions_table.exists():
            candidates = candidates.unionByName(decisions_table.read())
        decisions_table.replace(
            amendments.get_latest_amendments(candidates), batch=amendments_version
        )
    return decisions_table


def _load_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendments.as_records(read_reports(spark, data_dir), "report", "row_id")


def merge_report_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections, additions and withdrawals into the stored reports and return the result.

    A changed export is upserted by ``row_id``, then all recorded amendment decisions are reapplied.
    Nothing is written if both the export and the amendments are unchanged. Decisions are written before
    the reports, so the next run completes a merge that was interrupted between the two writes.
    """
    workspace = Workspace(spark, out_dir)
    decisions_table = record_amendments(workspace, data_dir)
    reports_table = workspace.table("current_reports")
    last_batch_id = "".join(reports_table.batches()[-1:])
    last_export_version = last_batch_id.partition("-")[0]
    export_version = get_reports_version(spark, data_dir) or last_export_version
    batch_id = f"{export_version}-{len(decisions_table.writes())}"
    if batch_id == last_batch_id:
        return reports_table.read()

    if not reports_table.exists():
        records = _load_report_records(spark, data_dir)
    elif export_version == last_export_version:
        records = reports_table.read()
    else:
        export_df = _load_report_records(spark, data_dir)
        records = export_df.unionByName(
            reports_table.read().join(export_df, ["origin", "source_id"], "left_anti")
        )
    return reports_table.replace(
        amendments.apply_amendments(records, decisions_table.read()), batch=batch_id
    )


def relabel_after_amendments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply amendments to the stored cell-weeks and return the resulting count and label changes.

    The export's baseline counts are reused until any of its files changes. Each run adjusts that baseline
    using only the amended reports, so rerunning with the same amendments is idempotent.
    """
    workspace = Workspace(spark, out_dir)
    export_version = get_reports_version(spark, data_dir)
    records = _load_report_records(spark, data_dir)
    baseline_table = workspace.table("unamended_counts")
    if baseline_table.batches()[-1:] != [export_version]:
        baseline_table.replace(
            derived.weekly_counts(spark, data_dir), batch=export_version
        )
    cell_weeks_table = workspace.table("cell_weeks")
    previous_df = (
        cell_weeks_table.read()
        if cell_weeks_table.exists()
        else cell_weeks_table.replace(hotspots.label_hotspots(baseline_table.read()))
    )

    counts = amendments.update_weekly_counts(
        baseline_table.read(), records, record_amendments(workspace, data_dir).read()
    )
    updated_df = cell_weeks_table.replace(hotspots.label_hotspots(materialize(counts)))
    return amendments.changed_cell_weeks(previous_df, updated_df)


class FeatureStore:
    """A stored feature table updated incrementally from batches of raw reports.

    Each batch updates three tables in order: cleaned incidents, cell-week profiles and features.
    Each table tracks its committed batches, so an interrupted batch can resume. The write that stores a
    batch's incidents also stores a marker row with a null week for every raw ``row_id`` ingested.
    """

    def __init__(self, workspace: Workspace):
        self.incidents = workspace.table(
            "feature_store/incidents", CELL_WEEK_KEY, PARTITION_BY_MONTH
        )
        self.profiles = workspace.table("feature_store/profiles", CELL_WEEK_KEY)
        self.features = workspace.table("feature_store/features", CELL_WEEK_KEY)
        if not self.incidents.part:
            raise ValidationError(
                f"the feature store in {workspace.path} has no receipts; build it in a new folder"
            )

    def loads(self) -> list[str]:
        """Return the IDs of the ingested batches, oldest first."""
        return self.incidents.batches()

    def unseen(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw reports that have not been ingested yet."""
        if not self.incidents.exists():
            return raw_df
        null_week_df = create_small_dataframe(
            raw_df.sparkSession, [[None]], "week_start date"
        )
        return materialize(
            raw_df.join(self.incidents.read_near(null_week_df), "row_id", "left_anti")
        )

    def apply(self, batch_id: str, raw_df: DataFrame) -> None:
        """Ingest a batch of reports unless ``batch_id`` was already applied, then update the features."""
        incidents = hotspots.assign_cell_weeks(cleaning.clean_incidents(raw_df)).select(
            *PROFILE_SOURCE_COLUMNS
        )
        # Write the null week explicitly so incident scans can skip the marker files using column statistics.
        ingestion_markers = raw_df.select(
            "row_id", lit(None).cast("date").alias("week_start")
        )
        self.incidents.append(incidents, batch_id, keyless=ingestion_markers)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply all pending ingested batches to the profile and feature tables."""
        batch_ids = self.loads()
        for index in range(len(self.features.batches()), len(batch_ids)):
            self._update_profiles(batch_ids[index], batch_ids[:index])
            self._update_features(batch_ids[index])

    def _update_profiles(self, batch_id: str, previous_batch_ids: list[str]) -> None:
        incoming_df = self.incidents.read_batches(batch_id).filter(
            isnotnull("week_start")
        )
        affected_df = scanned_df = incoming_df
        if previous_batch_ids:
            previous_df = self.incidents.read_batches(
                *previous_batch_ids, near=incoming_df
            )
            affected_df = increments.get_incidents_to_recompute(
                incoming_df, previous_df, self.profiles.read()
            )
            scanned_df = incoming_df.unionByName(previous_df)
        # Pack frequencies only for skewed cell-weeks; doing it for all would make each task sort its entire input.
        skewed_cell_weeks = find_skewed_cell_weeks(
            scanned_df.sample(CROWD_SAMPLE, SEED)
        )
        self.profiles.upsert(
            build_cell_week_profiles(affected_df, skewed_cell_weeks), batch_id
        )

    def _update_features(self, batch_id: str) -> None:
        profiles = self.profiles.read()
        threshold = hotspots.compute_hotspot_threshold(profiles).first()[0]
        existing_features = self.features.read() if self.features.exists() else None
        upserts = increments.compute_feature_upserts(
            existing_features, profiles, self.profiles.read_batches(batch_id), threshold
        )
        self.features.upsert(upserts.withColumn("load", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the feature table with a ``change`` column giving each row's change type in the latest batch."""
        is_latest_batch = col("load") == self.features.batches()[-1]
        change_type = when(is_latest_batch, col("change")).otherwise("unchanged")
        return self.features.read().select(
            *FEATURE_COLUMNS, change_type.alias("change")
        )


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_starts: Sequence[str] = ("2024-07-01 00:00:00",),
) -> DataFrame:
    """Refresh the stored feature table incrementally, producing the same result as a full rebuild.

    Every report with a new ``row_id`` is ingested, regardless of arrival time. Each arrival time in
    ``load_starts`` begins a new batch. The ``change`` column gives each row's change type in the last batch.
    """
    store = FeatureStore(Workspace(spark, out_dir))
    store.catch_up()
    raw_df = read_reports(spark, data_dir)
    required_columns = ["row_id", "received_at", *REPORT_FIELDS]
    require_columns(raw_df, required_columns, "raw reports")
    new_reports = store.unseen(raw_df.select(*required_columns))

    starts = ["the beginning", *sorted(set(load_starts))]
    interval_start = lit(starts[-1])
    for start, end in reversed(list(zip(starts, starts[1:]))):
        interval_start = when(col("received_at") < end, start).otherwise(interval_start)
    nonempty_intervals = {
        start for (start,) in new_reports.select(interval_start).distinct().collect()
    }
    for start in starts:
        # Load empty intervals once too, so that ``change`` always refers to the last interval.
        if start in nonempty_intervals or not any(
            batch_id.endswith(f" from {start}") for batch_id in store.loads()
        ):
            store.apply(
                f"load {len(store.loads()) + 1} from {start}",
                new_reports.filter(interval_start == start),
            )
    return store.read()
