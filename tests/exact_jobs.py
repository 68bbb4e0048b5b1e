"""Jobs with exact expected results, each mapped to its reference SQL query."""

from cellweek.plans import (
    checks,
    checks_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    hotspots,
    hotspots_sql,
    importances,
    importances_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    predictions,
    predictions_sql,
    profiling,
    profiling_sql,
    spatial,
    spatial_sql,
    steps,
    steps_sql,
    training,
    training_sql,
    trends,
    trends_sql,
)
from cellweek.streaming import predictions as prediction_streams
from cellweek.streaming import predictions_sql as prediction_streams_sql
from cellweek.streaming import reports as report_streams
from cellweek.streaming import reports_sql as report_streams_sql

EXACT_JOBS = {
    ingest.ingest_report_files: ingest_sql.PARSED_LINES,
    ingest.clean_incidents: ingest_sql.CLEAN_INCIDENTS,
    ingest.stage_table: ingest_sql.CLEAN_INCIDENTS,
    ingest.cleaning_report: ingest_sql.CLEANING_REPORT,
    ingest.profile_report_files: ingest_sql.FILE_PROFILES,
    profiling.inspect_raw_reports: profiling_sql.COLUMN_PROFILE,
    profiling.table_overview: profiling_sql.TABLE_OVERVIEW,
    profiling.null_counts: profiling_sql.CLEAN_NULL_COUNTS,
    profiling.describe_categorical: profiling_sql.TEXT_STATISTICS,
    profiling.distinct_counts: profiling_sql.CLEAN_DISTINCT_COUNTS,
    profiling.preview_rows: profiling_sql.FIRST_AND_LAST_ROWS,
    profiling.duplicate_row_count: profiling_sql.DUPLICATE_ROW_COUNT,
    profiling.describe_numeric: profiling_sql.NUMERIC_STATISTICS,
    profiling.date_parse_audit: profiling_sql.DATE_PARSE_AUDIT,
    profiling.reporting_delay: profiling_sql.REPORTING_DELAY,
    hotspots.label_hotspots: hotspots_sql.LABELLED_CELL_WEEKS,
    hotspots.label_incidents: hotspots_sql.LABELLED_INCIDENTS,
    hotspots.hotspot_summary: hotspots_sql.HOTSPOT_SUMMARY,
    hotspots.class_balance: hotspots_sql.CLASS_BALANCE,
    hotspots.hotspot_sensitivity: hotspots_sql.HOTSPOT_SENSITIVITY,
    hotspots.repeat_report_impact: hotspots_sql.DUPLICATE_REPORT_IMPACT,
    hotspots.recover_report_dates: hotspots_sql.RECOVERED_DATES,
    spatial.neighbour_history: spatial_sql.NEIGHBOUR_HISTORY,
    spatial.hotspot_streaks: spatial_sql.HOTSPOT_STREAKS,
    spatial.hotspot_regions: spatial_sql.HOTSPOT_REGIONS,
    spatial.hotspot_episodes: spatial_sql.HOTSPOT_EPISODES,
    spatial.incident_density_map: spatial_sql.DENSITY_MAP,
    spatial.hotspot_significance: spatial_sql.HOT_WEEK_CLUSTERS,
    trends.hotspot_transitions: trends_sql.HOTSPOT_TRANSITIONS,
    trends.cell_week_surges: trends_sql.CELL_WEEK_SURGES,
    trends.patrol_hit_rates: trends_sql.PATROL_HIT_RATES,
    trends.label_maturity: trends_sql.LABEL_MATURITY,
    exploration.exploration_report: exploration_sql.CHART_BARS,
    exploration.counts_by_year: exploration_sql.CELL_WEEKS_BY_YEAR,
    exploration.counts_by_weekday: exploration_sql.CELL_WEEKS_BY_WEEKDAY,
    exploration.counts_by_hour: exploration_sql.REPORTS_BY_HOUR,
    exploration.top_categories: exploration_sql.TOP_CATEGORIES,
    exploration.peak_values: exploration_sql.PEAK_VALUES,
    exploration.cell_activity_map: exploration_sql.ACTIVE_CELLS,
    exploration.hotspot_cell_map: exploration_sql.HOTSPOT_CELLS,
    exploration.top_cells_by_area: exploration_sql.TOP_CELLS_BY_AREA,
    exploration.area_year_rollup: exploration_sql.AREA_YEAR_ROLLUP,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.export_train_test: features_sql.INPUTS_AND_LABELS,
    features.build_snapshot_table: features_sql.SNAPSHOT_TABLE,
    features.forecast_feature_table: features_sql.FORECAST_TABLE,
    features.cell_history: features_sql.CELL_HISTORY,
    features.calendar_history: features_sql.CALENDAR_HISTORY,
    features.request_history_lookup: features_sql.REQUEST_HISTORY,
    features.split_summary: features_sql.SPLIT_SUMMARY,
    features.balanced_class_weights: features_sql.CLASS_WEIGHTS,
    training.fit_feature_encoder: training_sql.ENCODED_FEATURES,
    training.encode_features: training_sql.DESIGN_MATRIX,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.binary_metrics: evaluation_sql.BINARY_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.sliced_model_metrics: evaluation_sql.SLICED_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.baseline_metrics: evaluation_sql.BASELINE_METRICS,
    importances.rank_feature_importances: importances_sql.TOP_FEATURES,
    importances.importance_summary: importances_sql.IMPORTANCE_SUMMARY,
    importances.importance_by_input: importances_sql.IMPORTANCE_BY_INPUT,
    predictions.append_prediction_log: predictions_sql.ACCEPTED_RECORDS,
    predictions.history_dashboard: predictions_sql.PREDICTION_KPIS,
    predictions.filter_history: predictions_sql.MATCHING_RECORDS,
    predictions.export_history_csv: predictions_sql.EXPORTED_HISTORY,
    predictions.probability_histogram: predictions_sql.PROBABILITY_HISTOGRAM,
    predictions.predictions_per_day: predictions_sql.PREDICTIONS_PER_DAY,
    predictions.prediction_map_points: predictions_sql.MAP_POINTS,
    predictions.history_facets: predictions_sql.HISTORY_FACETS,
    predictions.latest_predictions: predictions_sql.LATEST_PREDICTIONS,
    predictions.prediction_outcomes: predictions_sql.PREDICTION_OUTCOMES,
    drift.category_vocabulary: drift_sql.CATEGORY_VOCABULARY,
    drift.unseen_categories: drift_sql.UNSEEN_CATEGORIES,
    drift.feature_drift: drift_sql.FEATURE_DRIFT,
    checks.check_feature_table: checks_sql.COLUMN_PROBLEMS,
    checks.check_leakage: checks_sql.LEAKED_COLUMNS,
    checks.check_split: checks_sql.SPLIT_CHECKS,
    checks.check_requests: checks_sql.REQUEST_VIOLATIONS,
    checks.check_prediction_records: checks_sql.RECORD_VIOLATIONS,
    checks.check_importances: checks_sql.IMPORTANCE_VIOLATIONS,
    checks.parse_week_start: checks_sql.WEEK_LABEL_STARTS,
    maintenance.merge_report_amendments: maintenance_sql.AMENDED_REPORTS,
    maintenance.relabel_after_amendments: maintenance_sql.CHANGED_CELL_WEEKS,
    maintenance.refresh_feature_table: maintenance_sql.REFRESHED_FEATURES,
    report_streams.stream_clean_incidents: report_streams_sql.ARRIVALS_PER_DAY,
    report_streams.stream_cell_week_counts: report_streams_sql.FROZEN_LABELS,
    report_streams.stream_hotspot_alerts: report_streams_sql.HOTSPOT_ALERTS,
    report_streams.stream_latest_cell_history: report_streams_sql.LATEST_CELL_HISTORY,
    prediction_streams.stream_session_dashboard: prediction_streams_sql.SESSION_METRICS,
    steps.parse_event_time: steps_sql.EVENT_TIMES,
    steps.calendar_features: steps_sql.CALENDAR_FIELDS,
    steps.hour_from_hhmm: steps_sql.PARSED_HOURS,
    steps.resolve_hour: steps_sql.RESOLVED_HOURS,
    steps.coerce_numeric: steps_sql.RAW_NUMBERS,
    steps.filter_valid_coordinates: steps_sql.VALID_COORDINATES,
    steps.fill_defaults: steps_sql.FILLED_DEFAULTS,
    steps.week_bucket: steps_sql.INCIDENT_WEEKS,
    steps.snap_to_grid: steps_sql.INCIDENT_CELLS,
    steps.cell_week_counts: steps_sql.WEEKLY_COUNTS,
    steps.hotspot_threshold: steps_sql.THRESHOLD,
    steps.dominant_values: steps_sql.DOMINANT_VALUES,
    steps.first_values: steps_sql.FIRST_VALUES,
    steps.first_per_cell_week: steps_sql.FIRST_REPORT_DETAILS,
    steps.sort_chronologically: steps_sql.SORTED_FIRST_REPORT_DETAILS,
    steps.temporal_split: steps_sql.SPLIT_ASSIGNMENTS,
    steps.lag_counts: steps_sql.LAGS,
    steps.rolling_previous_sum: steps_sql.ROLLING_SUMS,
    steps.cumulative_previous_sum: steps_sql.CUMULATIVE_SUMS,
    steps.drop_incomplete_rows: steps_sql.COMPLETE_HISTORIES,
    steps.standardize: steps_sql.STANDARDIZED_INPUTS,
    steps.one_hot_encode: steps_sql.ACTIVE_INDICATORS,
    steps.normalize_requests: steps_sql.TYPED_REQUESTS,
}
