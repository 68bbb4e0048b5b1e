"""Streaming jobs for scoring requests and logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from cellweek.functions.dates import truncate_to_seconds
from cellweek.models.classifiers import HotspotModel
from cellweek.operators.predictions import compute_session_kpis
from cellweek.operators.requests import review_requests
from cellweek.operators.rules import get_invalid_rows
from cellweek.plans import scoring
from cellweek.plans.lineage import Lineage
from cellweek.plans.training import serving_model
from cellweek.sources.inputs import read_table_stream
from cellweek.sources.workspace import Workspace, partition_by_id_range
from cellweek.spec import PREDICTION_COLUMNS
from cellweek.streaming.runner import cached, run_stream


def get_request_statuses(log_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return each request's status, with its prediction if scored or its invalid field count if rejected."""
    scored_df = log_df.selectExpr(
        "request_id",
        "predicted_at",
        "'scored' AS status",
        "0 AS bad_fields",
        *PREDICTION_COLUMNS
    )
    rejected_df = quarantine_df.select(
        "request_id",
        truncate_to_seconds("submitted_at").alias("predicted_at"),
        lit("rejected").alias("status"),
        size("problems").alias("bad_fields"),
    )
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score form requests as they arrive, logging or rejecting each exactly once.

    Requests are deduplicated against the log itself, so a duplicate is detected however late it
    arrives, even if the batch job scored the original.
    """
    workspace = Workspace(spark, out_dir)
    model = HotspotModel.load(serving_model(Lineage(workspace, data_dir), model_dir))
    log_table = scoring.request_log(workspace)
    quarantine_table = scoring.get_request_quarantine(workspace)

    def process_batch(requests_df: DataFrame, batch_name: str) -> None:
        with cached(review_requests(requests_df.distinct())) as reviewed_df:
            quarantine_table.append_new(get_invalid_rows(reviewed_df))
            with cached(
                scoring.answer_requests(model, log_table.unseen(reviewed_df))
            ) as scored_df:
                scoring.require_valid_records(scored_df)
                log_table.append(scored_df)

    requests_df = read_table_stream(spark, data_dir, "form_requests")
    run_stream(requests_df, workspace, "score_requests", process_batch, every=every)
    return get_request_statuses(log_table.read(), quarantine_table.read())


def stream_session_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one row of running totals per session, so a dashboard never has to scan the log."""
    workspace = Workspace(spark, out_dir)
    table = workspace.table(
        "live/sessions", ["session_id"], partition_by_id_range("session_id")
    )
    kpis_df = compute_session_kpis(
        read_table_stream(spark, data_dir, "prediction_history")
    )
    run_stream(kpis_df, workspace, "sessions", table.upsert, "update", every)
    return table.read()
