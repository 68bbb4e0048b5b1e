"""Individual pipeline steps, each run on the full dataset so that its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from cellweek.models.encoder import FeatureEncoder
from cellweek.operators import cleaning, features, history, hotspots, requests
from cellweek.operators.frames import alias_columns
from cellweek.plans import derived
from cellweek.sources.inputs import read_reports, read_table
from cellweek.spec import CELL_WEEK_KEY, MODEL_FEATURES, FeatureSpec


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw date string and parsed timestamp."""
    parsed_df = cleaning.parse_event_time(read_reports(spark, data_dir))
    return parsed_df.select("row_id", "date_occ", "occurred_at")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar features derived from each report's timestamp."""
    return cleaning.calendar_features(parse_event_time(spark, data_dir)).drop(
        "date_occ"
    )


def hour_from_hhmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw HHMM string and parsed hour."""
    parsed_df = cleaning.hour_from_hhmm(read_reports(spark, data_dir))
    return parsed_df.select("row_id", "time_occ", "hour")


def resolve_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's resolved hour with its possible sources, the HHMM string and the timestamp."""
    parsed_df = cleaning.hour_from_hhmm(
        cleaning.parse_event_time(read_reports(spark, data_dir))
    )
    return cleaning.resolve_hour(parsed_df).select(
        "row_id", "time_occ", "occurred_at", "hour"
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each report's codes and coordinates to numbers; invalid values become null."""
    columns = [*cleaning.CODE_COLUMNS, "lat", "lon"]
    return cleaning.coerce_numeric(read_reports(spark, data_dir), columns).select(
        "row_id", *columns
    )


def filter_valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of reports with a valid location."""
    return derived.incidents(spark, data_dir).select("row_id", "lat", "lon")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's codes and names with missing values marked as unknown."""
    typed_df = cleaning.coerce_numeric(
        read_reports(spark, data_dir), cleaning.CODE_COLUMNS
    )
    return cleaning.fill_defaults(typed_df).select(
        "row_id", *cleaning.CODE_COLUMNS, *cleaning.NAME_COLUMNS
    )


def week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to a week."""
    return hotspots.add_week_columns(
        derived.incidents(spark, data_dir).select("row_id", "occurred_at")
    )


def snap_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to a grid cell."""
    return hotspots.snap_to_grid(filter_valid_coordinates(spark, data_dir))


def cell_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per cell-week, without hotspot labels."""
    return derived.weekly_counts(spark, data_dir)


def hotspot_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum incident count for a hotspot, e.g. to use as a fixed threshold in streaming jobs."""
    return hotspots.compute_hotspot_threshold(derived.weekly_counts(spark, data_dir))


def dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell-week's most frequent weekday, hour, area, category and premise."""
    columns = list(features.DOMINANT_SOURCES.values())
    return features.compute_group_modes(
        derived.load_incidents_with_cell_week(spark, data_dir), CELL_WEEK_KEY, columns
    )


def first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month of each cell-week's first report."""
    return features.get_first_values(
        derived.load_incidents_with_cell_week(spark, data_dir),
        CELL_WEEK_KEY,
        ["year", "month"],
    )


def first_per_cell_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell-week's incident count and its first report in full."""
    return features.get_first_report_per_cell_week(
        derived.load_incidents_with_cell_week(spark, data_dir)
    )


def sort_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report of each cell-week, in chronological order."""
    return features.sort_chronologically(first_per_cell_week(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell-week to the train or test split chronologically."""
    return features.add_temporal_split(first_values(spark, data_dir))


def lag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell-week's count with lagged counts for the cell's previous three active weeks."""
    return history.add_lag_counts(derived.weekly_counts(spark, data_dir))


def rolling_previous_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell-week's count with the rolling sum over the cell's previous four active weeks."""
    return history.add_rolling_previous_sum(derived.weekly_counts(spark, data_dir))


def cumulative_previous_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell-week's count with the cumulative sum over the cell's earlier weeks."""
    return history.add_cumulative_previous_sum(derived.weekly_counts(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-weeks that have enough history for training."""
    return features.drop_incomplete_rows(
        history.add_history_features(derived.weekly_counts(spark, data_dir))
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features as z-scores, using statistics from the training split."""
    features_df = derived.load_features(spark, data_dir)
    encoder = FeatureEncoder.fit(
        features_df.filter("split = 'train'"), FeatureSpec(MODEL_FEATURES.numeric, ())
    )
    z_scores = {f"num__{name}": z_score for name, z_score in encoder.z_scores().items()}
    return features_df.select(*CELL_WEEK_KEY, "split", *alias_columns(z_scores))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indicators for each row of the feature table."""
    columns = MODEL_FEATURES.categorical
    features_df = derived.load_features(spark, data_dir)
    encoder = FeatureEncoder.fit(
        features_df.filter("split = 'train'"), FeatureSpec(columns, columns)
    )
    return encoder.entries(features_df, [*CELL_WEEK_KEY, "split"]).drop("encoded_value")


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate form requests and normalize them to model inputs; unparseable values become null."""
    distinct_df = read_table(
        spark, data_dir, "form_requests", ["request_id", *MODEL_FEATURES.names]
    ).distinct()
    return requests.normalize_requests(distinct_df)
