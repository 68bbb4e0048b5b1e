"""Batch scoring jobs that use a saved model.

``model_dir`` is the model to load. If omitted, the random forest in ``out_dir`` is used, and an error is
raised if there is none. A temporary model is trained only for trial runs that set neither directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cellweek.models import explain
from cellweek.models.classifiers import HotspotModel
from cellweek.operators import predictions, requests
from cellweek.operators.rules import (
    enforce_no_violations,
    get_invalid_rows,
    get_valid_rows,
    explode_violations,
)
from cellweek.plans.lineage import Lineage
from cellweek.plans.training import get_or_build_features, serving_model
from cellweek.session import run_concurrently
from cellweek.sources.inputs import read_table
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Table, Workspace, partition_by_id_range
from cellweek.spec import CELL_WEEK_KEY, PREDICTION_COLUMNS


def request_log(workspace: Workspace) -> Table:
    """Return the log table of scored form requests."""
    return workspace.table(
        "request_log", ["request_id"], partition_by_id_range("request_id")
    )


def get_request_quarantine(workspace: Workspace) -> Table:
    """Return the quarantine table of rejected form requests and their validation errors."""
    return workspace.table(
        "refused_requests", ["request_id"], partition_by_id_range("request_id")
    )


def answer_requests(model: HotspotModel, reviewed: DataFrame) -> DataFrame:
    """Score the form requests that passed validation and return their prediction records."""
    return requests.build_prediction_records(
        model.score(requests.normalize_requests(get_valid_rows(reviewed)))
    )


def require_valid_records(records_df: DataFrame) -> None:
    """Raise if any record has an invalid class or probability, so that it is never written to the log."""
    violations_df = explode_violations(
        predictions.validate_records(records_df), ["request_id"]
    )
    enforce_no_violations(violations_df, "model outputs are invalid")


def _read_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_requests", requests.REQUEST_COLUMNS)


def serve_form_requests(
    workspace: Workspace, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run ``score_form_requests`` in a given workspace, loading the model and validating requests concurrently."""
    requests_df = _read_form_requests(workspace.spark, data_dir)
    log_table = request_log(workspace)
    model, validated_df = run_concurrently(
        workspace.spark,
        [
            lambda: HotspotModel.load(
                serving_model(Lineage(workspace, data_dir), model_dir)
            ),
            lambda: materialize(
                requests.review_requests(log_table.unseen(requests_df).distinct())
            ),
        ],
    )
    records_df = materialize(answer_requests(model, validated_df))
    require_valid_records(records_df)
    get_request_quarantine(workspace).append_new(get_invalid_rows(validated_df))
    log_table.append(records_df)
    return log_table.read_near(requests_df).join(
        requests_df.select("request_id").distinct(), "request_id", "left_semi"
    )


def score_hotspots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every row of the feature table and return the predictions alongside the true labels."""
    lineage = Lineage(Workspace(spark, out_dir), data_dir)
    model = HotspotModel.load(serving_model(lineage, model_dir))
    predictions_df = requests.format_predictions(
        model.score(get_or_build_features(lineage))
    )
    return predictions_df.select(
        *CELL_WEEK_KEY, "split", "hotspot", *PREDICTION_COLUMNS
    )


def score_form_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate, cast and score form requests, log each prediction once, and quarantine invalid requests.

    Requests already in the log are not rescored; their logged predictions are returned.
    """
    return serve_form_requests(Workspace(spark, out_dir), data_dir, model_dir)


def union_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the form requests and union the results with the existing prediction history."""
    predictions_df = score_form_requests(spark, data_dir, out_dir, model_dir)
    return predictions.union_history(
        read_table(spark, data_dir, "prediction_history"), predictions_df
    )


def score_api_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return a response for every JSON API request, with either a prediction or a rejection reason."""
    workspace = Workspace(spark, out_dir)
    model = HotspotModel.load(serving_model(Lineage(workspace, data_dir), model_dir))
    calls_df = materialize(
        requests.validate_calls(
            read_table(spark, data_dir, "api_requests"), model.encoder.spec
        )
    )
    rejected_df = workspace.table("refused_calls").replace(
        calls_df.filter("status != 'ok'").select("call_id", "status", "offending_keys")
    )
    predictions_df = requests.format_predictions(
        model.score(calls_df.filter("status = 'ok'"))
    )
    responses_df = predictions_df.select(
        "call_id", "status", *PREDICTION_COLUMNS
    ).unionByName(rejected_df.drop("offending_keys"), allowMissingColumns=True)
    return workspace.table("call_replies").replace(responses_df)


def explain_forest_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each valid request's probability into 15 signed contributions, one per feature, largest first."""
    model_artifact = serving_model(
        Lineage(Workspace(spark, out_dir), data_dir), model_dir
    )
    model = HotspotModel.load(model_artifact)
    nodes = explain.load_forest_nodes(spark, model, model_artifact.latest().path)
    valid_df = get_valid_rows(
        requests.review_requests(_read_form_requests(spark, data_dir).distinct())
    )
    return explain.explain_scores(
        model, nodes, requests.normalize_requests(valid_df), "request_id"
    )
