"""Tests that the serving jobs parse and validate each row only once."""

from threading import Barrier
from unittest.mock import patch

import pytest

from cellweek.functions.dates import log_time
from cellweek.functions.text import to_number
from cellweek.operators.requests import validate_calls
from cellweek.plans import predictions, scoring
from tests.support import plans_run


def capture_job_plans(job, spark, data_dir, out_dir, trained):
    with plans_run(spark) as plans:
        assert (
            job(
                spark, data_dir, out_dir, trained.model("random_forest").folder.path
            ).count()
            > 0
        )
    return plans


def test_form_requests_are_validated_once(spark, small_data, out_dir, trained):
    plans = capture_job_plans(
        scoring.union_history, spark, small_data, out_dir, trained
    )
    assert sum("unknown_name" in plan for plan in plans) == 1


def test_payload_keys_are_compared_once_per_validation_rule(spark):
    validated_df = validate_calls(
        spark.range(1).selectExpr(
            "id AS call_id", "to_json(struct(id AS hotspot)) AS payload"
        )
    )
    plan = validated_df._jdf.queryExecution().optimizedPlan().toJSON()
    assert (plan.count("ArrayExcept"), plan.count("ArrayIntersect")) == (2, 2)
    assert validated_df.first()[:3] == (0, "leakage", ["hotspot"])


def test_review_scans_prediction_history_once(spark, small_data, out_dir, trained):
    plans = capture_job_plans(
        predictions.serve_and_review_predictions, spark, small_data, out_dir, trained
    )
    assert sum("prediction_history.parquet" in plan for plan in plans) == 1


def test_review_does_not_materialize_request_log(spark, small_data, out_dir, trained):
    with patch.object(
        predictions, "materialize", wraps=predictions.materialize
    ) as materialize_spy:
        capture_job_plans(
            predictions.serve_and_review_predictions,
            spark,
            small_data,
            out_dir,
            trained,
        )
    input_files = [
        file
        for call in materialize_spy.call_args_list
        for file in call.args[0].inputFiles()
    ]
    assert input_files and not any(
        "/tables/request_log/" in file for file in input_files
    )


def test_request_validation_and_model_loading_run_concurrently(
    spark, small_data, out_dir, trained
):
    barrier = Barrier(2, timeout=20)

    def patch_with_barrier(module, name):
        original = getattr(module, name)

        def wait_then_call(*args):
            barrier.wait()
            return original(*args)

        return patch.object(module, name, wait_then_call)

    with patch_with_barrier(scoring, "serving_model"), patch_with_barrier(
        scoring.requests, "review_requests"
    ):
        capture_job_plans(
            scoring.score_form_requests, spark, small_data, out_dir, trained
        )


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_to_number_uses_one_regex_match_and_one_cast(spark, tmp_path):
    spark.range(3).selectExpr("string(id) AS text").write.parquet(
        path := str(tmp_path / "texts")
    )
    plan = get_optimized_plan(
        spark.read.parquet(path).select(to_number("text").alias("number"))
    )
    assert (plan.count("RLIKE"), plan.count("try_cast")) == (1, 1)


@pytest.mark.parametrize(
    ("read", "kind", "texts"),
    [
        (
            to_number,
            "double",
            [
                "0.1",
                "-0.0",
                "4.9e-324",
                "-1.7976931348623157e308",
                "NaN",
                "Infinity",
                "-Infinity",
            ],
        ),
        (
            log_time,
            "timestamp_ntz",
            [
                "2024-03-10 02:30:00",
                "1969-12-31 23:59:59.5",
                "2024-01-01 00:00:00.000001",
            ],
        ),
        (
            log_time,
            "timestamp_ntz",
            [
                "0001-01-01",
                "9999-12-31 23:59:59",
                "0000-12-31",
                "+10000-01-01",
                "-0001-01-01",
            ],
        ),
    ],
)
def test_typed_values_match_parsed_strings_without_regex_parsing(
    spark, tmp_path, read, kind, texts
):
    text_df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    text_df.selectExpr(f"cast(text AS {kind}) AS value").write.parquet(
        path := str(tmp_path / "values")
    )
    df = spark.read.parquet(path).selectExpr("value", "string(value) AS text")
    assert "RLIKE" not in get_optimized_plan(df.select(read("value").alias("read")))
    from_typed, from_text = zip(
        *df.select(read("value").cast("string"), read("text").cast("string")).collect()
    )
    assert from_typed == from_text and any(from_typed)
