"""Jobs that store, filter, export and monitor the prediction history.

The jobs read the ``prediction_history`` table. If ``served_in`` (the scoring jobs' output directory) is set,
they also read the predictions logged there. With ``earlier=False``, they read only those predictions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, to_date, zeroifnull

from cellweek.errors import ValidationError
from cellweek.functions.dates import log_time
from cellweek.operators import predictions
from cellweek.operators.frames import union_tables
from cellweek.operators.requests import RECORD_COLUMNS
from cellweek.operators.rules import get_invalid_rows, get_valid_rows
from cellweek.plans import derived
from cellweek.plans.scoring import request_log, serve_form_requests
from cellweek.session import run_concurrently
from cellweek.sources.csv_files import read_csv, with_file_positions
from cellweek.sources.inputs import read_table
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Workspace, partition_by_id_range
from cellweek.spec import PREDICTION_COLUMNS


def _load_history(
    spark: SparkSession, data_dir: str, served_in: str | None, earlier: bool
) -> DataFrame:
    if served_in is None:
        if not earlier:
            raise ValidationError("leaving out the earlier history needs served_in")
        return read_table(spark, data_dir, "prediction_history")
    request_log_df = request_log(Workspace(spark, served_in)).read()
    if not earlier:
        return predictions.assign_log_ids(request_log_df)
    return predictions.union_history(
        read_table(spark, data_dir, "prediction_history"), request_log_df
    )


def append_records(workspace: Workspace, batch_df: DataFrame) -> DataFrame:
    """Append a batch's valid records to the log, quarantine the invalid ones, and return the full log.

    Records whose ``log_id`` is already stored are skipped, so replaying a batch is idempotent.
    """
    validated_df = predictions.validate_records(batch_df)
    log_table = workspace.table(
        "prediction_log", ["log_id"], partition_by_id_range("log_id")
    )
    quarantine = workspace.table(
        "refused_predictions", ["log_id"], partition_by_id_range("log_id")
    )
    valid_df = predictions.parse_history(get_valid_rows(validated_df))
    run_concurrently(
        workspace.spark,
        [
            partial(log_table.append_new, valid_df),
            partial(quarantine.append_new, get_invalid_rows(validated_df)),
        ],
    )
    return log_table.read()


def append_prediction_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_starts: Sequence[str] = ("2024-07-01",),
) -> DataFrame:
    """Validate the prediction history and append it to a persistent log in chronological batches.

    Each date in ``batch_starts`` begins a new batch. Records with unparsable timestamps go in the first batch.
    """
    workspace = Workspace(spark, out_dir)
    history = read_table(spark, data_dir, "prediction_history")
    prediction_date = to_date(log_time("predicted_at"))
    batch_id_col = zeroifnull(
        sum(((prediction_date >= start).cast("int") for start in batch_starts), lit(0))
    )
    for batch_id in range(len(batch_starts) + 1):
        log_df = append_records(workspace, history.filter(batch_id_col == batch_id))
    return log_df


def _refresh_dashboard(
    workspace: Workspace, folder: str, history: DataFrame, id_column: str = "log_id"
) -> DataFrame:
    """Overwrite the four dashboard panel tables and return the saved KPIs."""
    panels = {
        "headline": predictions.history_kpis,
        "histogram": predictions.probability_histogram,
        "trend": predictions.predictions_per_day,
        "map": partial(predictions.prediction_map_points, id_column=id_column),
    }

    def refresh_panel(name: str) -> DataFrame:
        return workspace.table(f"{folder}/{name}").replace(panels[name](history))

    return run_concurrently(
        workspace.spark, [partial(refresh_panel, name) for name in panels]
    )[0]


def _export_in_order(
    workspace: Workspace, name: str, sorted_df: DataFrame
) -> DataFrame:
    """Overwrite a CSV export and read it back with each record's ``position``."""
    return with_file_positions(
        read_csv(
            workspace.spark, workspace.export_csv(name, sorted_df), sorted_df.schema
        )
    )


def history_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Refresh the dashboard's histogram, trend and map, and return its KPIs."""
    return _refresh_dashboard(
        Workspace(spark, out_dir),
        "dashboard",
        _load_history(spark, data_dir, served_in, earlier),
    )


def filter_history(
    spark: SparkSession,
    data_dir: str,
    label: str | None = "HOTSPOT",
    area: str | None = "Quillmarket",
    probability: tuple[float, float] = (0.5, 0.9),
    dates: tuple[str, str] | None = ("2024-03-01", "2024-10-31"),
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Filter the history and number the matching records, newest first. Filters set to None are ignored."""
    return predictions.filter_history(
        _load_history(spark, data_dir, served_in, earlier),
        label,
        area,
        probability,
        dates,
    )


def export_history_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Export the full history to CSV, newest first, and return the records read back from the files."""
    records_df = predictions.parse_history(
        _load_history(spark, data_dir, served_in, earlier)
    ).select("log_id", *RECORD_COLUMNS)
    sorted_df = records_df.orderBy(*predictions.newest_first_order())
    exported_df = _export_in_order(
        Workspace(spark, out_dir), "prediction_history", sorted_df
    )
    return exported_df.select("log_id", "position", *RECORD_COLUMNS)


def probability_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = 10,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Compute a histogram of the logged probabilities to show how confident the model is."""
    return predictions.probability_histogram(
        _load_history(spark, data_dir, served_in, earlier), bins
    )


def predictions_per_day(
    spark: SparkSession,
    data_dir: str,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Count predictions per day to track service usage. Days without predictions are omitted."""
    return predictions.predictions_per_day(
        _load_history(spark, data_dir, served_in, earlier)
    )


def prediction_map_points(
    spark: SparkSession,
    data_dir: str,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Return map points for the logged predictions, dropping those with non-numeric coordinates."""
    return predictions.prediction_map_points(
        _load_history(spark, data_dir, served_in, earlier)
    )


def history_facets(
    spark: SparkSession,
    data_dir: str,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Return the history's search facets: its distinct areas and overall date range."""
    return predictions.get_history_facets(
        _load_history(spark, data_dir, served_in, earlier)
    )


def latest_predictions(
    spark: SparkSession,
    data_dir: str,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Return the latest record and the prediction count for each session."""
    return predictions.get_latest_per_session(
        _load_history(spark, data_dir, served_in, earlier)
    )


def prediction_outcomes(
    spark: SparkSession,
    data_dir: str,
    served_in: str | None = None,
    earlier: bool = True,
) -> DataFrame:
    """Evaluate past predictions against their cells' actual labels, as a weekly confusion matrix and Brier score."""
    cell_weeks_df = derived.load_labelled_cell_weeks(spark, data_dir)
    return predictions.evaluate_prediction_outcomes(
        _load_history(spark, data_dir, served_in, earlier), cell_weeks_df
    )


def serve_and_review_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    earlier: bool = True,
    label: str | None = "HOTSPOT",
    area: str | None = "Quillmarket",
    probability: tuple[float, float] = (0.5, 0.9),
    dates: tuple[str, str] | None = ("2024-03-01", "2024-10-31"),
) -> DataFrame:
    """Score new form requests, then refresh the dashboard, search results and export for all logged predictions.

    Returns the records read back from the export, with a flag for search matches and the dashboard KPIs.
    A record's ``origin`` is 'request' or 'history'; ``earlier=False`` excludes the latter.
    """
    workspace = Workspace(spark, out_dir)
    join_keys = ["origin", "source_id"]

    def score_and_load_requests() -> DataFrame:
        serve_form_requests(workspace, data_dir, model_dir)
        return predictions.add_origin_key(
            request_log(workspace).read(), "request", "request_id"
        )

    def load_stored_history() -> DataFrame:
        # Materialize so the strings are parsed only once; every panel, the search and the export read these records.
        stored_df = read_table(spark, data_dir, "prediction_history")
        return materialize(predictions.add_origin_key(stored_df, "history", "log_id"))

    records_df = union_tables(
        run_concurrently(
            spark,
            (
                [score_and_load_requests, load_stored_history]
                if earlier
                else [score_and_load_requests]
            ),
        )
    )

    def save_search_results() -> DataFrame:
        filtered_df = predictions.filter_history(
            records_df, label, area, probability, dates, "key"
        )
        return workspace.table("review/search").replace(
            filtered_df.select("key.*", "position", *RECORD_COLUMNS)
        )

    def export_records() -> DataFrame:
        sorted_df = records_df.orderBy(*predictions.newest_first_order("key")).select(
            "key.*", *RECORD_COLUMNS
        )
        return _export_in_order(workspace, "reviewed_predictions", sorted_df)

    dashboard_task = partial(_refresh_dashboard, workspace, "review", records_df, "key")
    kpis_df, matches_df, exported_df = run_concurrently(
        spark, [dashboard_task, save_search_results, export_records]
    )
    kpi_columns = ["total_predictions", "hotspot_predictions", "average_probability"]
    return exported_df.join(
        matches_df.select(*join_keys, lit(True).alias("found")), join_keys, "left"
    ).select(
        *join_keys,
        "position",
        "predicted_at",
        "area_name",
        "rolling_4",
        *PREDICTION_COLUMNS,
        isnotnull("found").alias("found"),
        *(kpis_df.select(name).scalar().alias(name) for name in kpi_columns),
    )
