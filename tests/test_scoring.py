"""Tests for batch and streaming scoring of form and JSON API requests with the saved random forest."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from math import isfinite
from statistics import mean, median
from unittest.mock import patch

import numpy as np
import pytest

from cellweek.errors import MissingArtifactError
from cellweek.functions.kernels import path_contributions
from cellweek.operators import predictions, requests
from cellweek.plans import checks_sql, scoring, steps_sql
from cellweek.plans import predictions as history_jobs
from cellweek.sources.inputs import read_table
from cellweek.sources.workspace import Workspace
from cellweek.spec import MODEL_FEATURES
from cellweek.streaming.predictions import stream_score_requests
from tests.support import assert_same_rows, fetch_sql_rows, crash_at_write
from tests.tables import (
    DEFAULT_FEATURES,
    read_rows,
    make_prediction_record,
    make_request,
    write_tables,
)


@pytest.fixture
def model_dir(trained):
    return trained.model("random_forest").folder.path


def make_payload(without=(), **overrides):
    return json.dumps(
        {
            key: value
            for key, value in (DEFAULT_FEATURES | overrides).items()
            if key not in without
        }
    )


def test_valid_requests_are_cast_scored_and_logged_once(
    spark, awkward_data, out_dir, model_dir
):
    scoring.score_form_requests(spark, awkward_data, out_dir, model_dir)
    scored_df = scoring.score_form_requests(spark, awkward_data, out_dir, model_dir)
    valid_rows = fetch_sql_rows(
        awkward_data,
        f"FROM ({steps_sql.TYPED_REQUESTS}) ANTI JOIN ({checks_sql.REQUEST_VIOLATIONS}) USING (request_id)",
    )
    assert_same_rows(
        scored_df.select("request_id", *MODEL_FEATURES.names).collect(), valid_rows
    )

    submitted_at = {
        row["request_id"]: row["submitted_at"]
        for row in read_rows(awkward_data, "form_requests")
    }
    for row in scored_df.collect():
        assert row.predicted_at == submitted_at[row.request_id].replace(microsecond=0)
        assert row.probability == round(row.probability, 6) and row.prediction == (
            row.probability > 0.5
        )
        assert row.prediction_label == ["NOT A HOTSPOT", "HOTSPOT"][row.prediction]

    workspace = Workspace(spark, out_dir)
    log_df = scoring.request_log(workspace).read()
    assert_same_rows(log_df.collect(), scored_df.collect())
    assert scoring.get_request_quarantine(workspace).read().count() == len(
        submitted_at
    ) - len(valid_rows)
    assert predictions.filter_history(log_df, id_column="request_id").count() == len(
        valid_rows
    )


def test_cells_with_more_recent_incidents_score_higher(spark, medium_data, model_dir):
    rows = scoring.score_form_requests(
        spark, medium_data, model_dir=model_dir
    ).collect()
    median_count = median(row.rolling_4 for row in rows)
    high, low = (
        [row.probability for row in rows if (row.rolling_4 > median_count) == above]
        for above in (1, 0)
    )
    assert mean(high) > mean(low) + 0.1


@pytest.mark.parametrize(
    "serve",
    [scoring.score_form_requests, scoring.score_api_requests, stream_score_requests],
)
@pytest.mark.parametrize("folder", ["out_dir", "model_dir"])
def test_missing_saved_model_raises_instead_of_training(
    spark, small_data, out_dir, serve, folder
):
    with pytest.raises(MissingArtifactError):
        serve(spark, small_data, **{folder: out_dir})


def test_logged_requests_are_not_scored_again(spark, tmp_path, out_dir, model_dir):
    input_dir = write_tables(
        tmp_path / "inbox", form_requests=[make_request(1), make_request(2)]
    )
    scoring.score_form_requests(spark, input_dir, out_dir, model_dir)
    write_tables(input_dir, form_requests=[make_request(2), make_request(3)])
    with patch.object(
        scoring, "answer_requests", wraps=scoring.answer_requests
    ) as scoring_spy:
        scored_df = scoring.score_form_requests(spark, input_dir, out_dir, model_dir)
    assert [row.request_id for row in scoring_spy.call_args.args[1].collect()] == [3]
    assert sorted(row.request_id for row in scored_df.collect()) == [1, 2, 3]


def test_scored_requests_appear_in_dashboard_search_and_export(
    spark, tmp_path, out_dir, model_dir
):
    data = write_tables(
        tmp_path / "in",
        form_requests=[make_request(0), make_request(7)],
        prediction_history=[make_prediction_record(7)],
    )
    scoring.score_form_requests(spark, data, out_dir, model_dir)
    match_all = {"label": None, "probability": (0, 1)}
    for include_history, expected in ((True, [7, -8, -1]), (False, [-8, -1])):
        source = {"served_in": out_dir, "earlier": include_history}
        assert history_jobs.history_dashboard(
            spark, data, **source
        ).first().total_predictions == len(expected)
        filtered_df = history_jobs.filter_history(spark, data, **match_all, **source)
        for df in (filtered_df, history_jobs.export_history_csv(spark, data, **source)):
            assert [row.log_id for row in df.orderBy("position").collect()] == expected


def test_api_requests_get_first_matching_status(spark, tmp_path, out_dir, model_dir):
    # Synthetic payloads, most deliberately invalid, with their expected status and offending keys.
    cases = [
        (make_payload(), "ok", None),
        (json.dumps(dict(reversed(DEFAULT_FEATURES.items()))), "ok", None),
        (make_payload(lag_1=" 3 ", rolling_4=2.1e1), "ok", None),
        ('{"lag_1": "x", "area_name": 3, ' + make_payload()[1:], "ok", None),
        (make_payload().replace("year", "\\u0079ear"), "ok", None),
        (None, "malformed", None),
        (make_payload()[:-1], "malformed", None),
        (make_payload() + "{}", "malformed", None),
        (f"[{make_payload()}]", "malformed", None),
        (make_payload(["year"], hotspot=None), "leakage", ["hotspot"]),
        (make_payload(["hour"], HOUR=1), "missing_input", ["hour"]),
        (make_payload(client={"hotspot": 1}, year="x"), "unexpected_input", ["client"]),
        (make_payload(year=None, hour=True), "not_numeric", ["year", "hour"]),
        (make_payload(area=[1], lag_1="NaN"), "not_numeric", ["area", "lag_1"]),
        (make_payload()[:-1] + ', "lag_2": 1e999}', "not_numeric", ["lag_2"]),
    ]
    called_at = datetime(2024, 1, 1)
    calls = [
        {"call_id": i, "called_at": called_at, "payload": case[0]}
        for i, case in enumerate(cases)
    ]
    data = write_tables(tmp_path, api_requests=calls, form_requests=[make_request(1)])
    responses = sorted(
        scoring.score_api_requests(spark, data, out_dir, model_dir).collect()
    )
    assert [row.status for row in responses] == [status for _, status, _ in cases]

    (form_result,) = scoring.score_form_requests(
        spark, data, out_dir, model_dir
    ).collect()
    assert all(
        row[2:] == (form_result[-3:] if row.status == "ok" else (None,) * 3)
        for row in responses
    )
    rejected_rows = sorted(
        Workspace(spark, out_dir).table("refused_calls").read().collect()
    )
    assert [row.offending_keys for row in rejected_rows] == [
        keys for _, status, keys in cases if status != "ok"
    ]


def reference_status(text):
    try:
        payload = json.loads(text or "")
    except ValueError:
        return "malformed"
    if not isinstance(payload, dict):
        return "malformed"
    if payload.keys() & {"incident_count", "hotspot"}:
        return "leakage"
    if payload.keys() != DEFAULT_FEATURES.keys():
        return (
            "missing_input"
            if DEFAULT_FEATURES.keys() - payload.keys()
            else "unexpected_input"
        )
    try:
        all_numeric = all(
            isfinite(float(str(payload[name]))) for name in MODEL_FEATURES.numeric
        )
    except ValueError:
        all_numeric = False
    return "ok" if all_numeric else "not_numeric"


def test_api_statuses_match_stdlib_reference(spark, medium_data):
    calls = read_rows(medium_data, "api_requests")
    expected = {call["call_id"]: reference_status(call["payload"]) for call in calls}
    validated_df = requests.validate_calls(
        read_table(spark, medium_data, "api_requests")
    )
    assert dict(validated_df.select("call_id", "status").collect()) == expected
    assert len(set(expected.values())) == 6


def test_only_json_strings_are_parsed_as_categories(spark):
    values = ["7", 7, None, True, ["a"], {"a": 1}, 'x\n"é"😀']
    payloads = [make_payload(area_name=value) for value in values] + [
        make_payload()[:-1] + ', "area_name": null}'
    ]
    calls_df = spark.createDataFrame(
        list(enumerate(payloads)), "call_id int, payload string"
    )
    parsed_rows = sorted(
        requests.validate_calls(calls_df)
        .select("call_id", "status", "area_name")
        .collect()
    )
    assert [row[1:] for row in parsed_rows] == [
        ("ok", name) for name in ["7", *[None] * 5, values[-1], None]
    ]


def test_streaming_scores_match_batch_scores(
    spark, awkward_data, tmp_path, out_dir, model_dir
):
    rows = read_rows(awkward_data, "form_requests")
    input_dir = write_tables(tmp_path / "inbox", form_requests=rows[::3])
    with crash_at_write("request_log", once_written=True):
        stream_score_requests(spark, input_dir, out_dir, model_dir=model_dir)
    write_tables(input_dir, form_requests=rows)
    status_df = stream_score_requests(spark, input_dir, out_dir, model_dir=model_dir)

    scored_df = status_df.filter("status = 'scored'").drop("status", "bad_fields")
    batch_df = scoring.score_form_requests(spark, awkward_data, model_dir=model_dir)
    assert_same_rows(scored_df.collect(), batch_df.select(*scored_df.columns).collect())
    violation_counts = Counter(
        row[0] for row in fetch_sql_rows(awkward_data, checks_sql.REQUEST_VIOLATIONS)
    )
    rejected_df = status_df.filter("status = 'rejected' AND probability IS NULL")
    assert_same_rows(
        rejected_df.select("request_id", "bad_fields").collect(),
        violation_counts.items(),
    )


def test_feature_table_scores_match_training_run(spark, medium_data, trained):
    scored_rows = (
        scoring.score_hotspots(spark, medium_data, trained.path)
        .filter("split = 'test'")
        .collect()
    )
    expected = sorted(trained.table("random_forest_test_scores").read().collect())
    probabilities = [row.probability for row in sorted(scored_rows)]
    assert probabilities == pytest.approx(
        [row.probability for row in expected], abs=1e-6
    )


def test_union_history_adds_new_predictions_with_unique_ids(
    spark, awkward_data, out_dir, model_dir
):
    combined = scoring.union_history(spark, awkward_data, out_dir, model_dir).collect()
    scored_count = scoring.request_log(Workspace(spark, out_dir)).read().count()
    assert Counter(row.request_id is None for row in combined) == {
        True: 600,
        False: scored_count,
    }
    assert len({row.log_id for row in combined} - {None}) == len(combined)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_feature_contributions_sum_to_served_probability(
    spark, request, model_dir, data
):
    data = request.getfixturevalue(data)
    scored_rows = scoring.score_form_requests(
        spark, data, model_dir=model_dir
    ).collect()
    contributions = defaultdict(list)
    for row in scoring.explain_forest_scores(
        spark, data, model_dir=model_dir
    ).collect():
        contributions[row.request_id].append(row)
    assert len(contributions) == len(scored_rows)
    for prediction in scored_rows:
        ranked = sorted(
            contributions[prediction.request_id], key=lambda row: row.contribution_rank
        )
        assert sorted(row.input_column for row in ranked) == sorted(
            MODEL_FEATURES.names
        )
        assert ranked == sorted(ranked, key=lambda row: -abs(row.contribution))
        reconstructed = ranked[0].base_probability + sum(
            row.contribution for row in ranked
        )
        assert (reconstructed, ranked[0].probability) == pytest.approx(
            (prediction.probability,) * 2, abs=1e-6
        )


def test_each_split_is_attributed_to_its_feature():
    nodes = {
        "roots": [0],
        "left": [1, -1, 3, -1, -1],
        "right": [2, -1, 4, -1, -1],
        "input": [0, 0, 1, 0, 0],
        "indicator": [-1, -1, 7, -1, -1],
        "threshold": [0.0, 0, 0.5, 0, 0],
        "rate": [0.5, 0.2, 0.7, 0.6, 1.0],
    }
    values = np.array([[0.0, 7], [1.0, 7], [1.0, -1]])
    contributions = path_contributions(
        values, {name: np.array(column) for name, column in nodes.items()}
    )
    np.testing.assert_allclose(contributions, [[-0.3, 0], [0.2, 0.3], [0.2, -0.1]])


def test_review_combines_served_and_historical_predictions(
    spark, tmp_path, out_dir, model_dir
):
    # Synthetic logs with overlapping IDs, one shared timestamp and some malformed values.
    special_chars = 'a "b",\\\nc'
    history = [
        make_prediction_record(
            -2, predicted_at="2024-03-01 09:30:00", area_name="Quillmarket"
        ),
        make_prediction_record(
            1,
            predicted_at="never",
            area_name=special_chars,
            lat_grid="north",
            probability="7x",
        ),
        make_prediction_record(2, area_name="", prediction=0),
    ]
    form_requests = [
        make_request(1),
        make_request(1),
        make_request(-3),
        make_request(5, hour="25"),
    ]
    data = write_tables(
        tmp_path / "data", form_requests=form_requests, prediction_history=history
    )

    def run_review(**options):
        result = history_jobs.serve_and_review_predictions(
            spark, data, out_dir, model_dir, **options
        )
        return sorted(result.collect(), key=lambda row: row.position)

    rows = run_review()
    keys = [
        ("history", 2),
        ("history", -2),
        ("request", -3),
        ("request", 1),
        ("history", 1),
    ]
    assert [row[:3] for row in rows] == [
        (*key, position) for position, key in enumerate(keys, 1)
    ]
    assert [row.found for row in rows if row.origin == "history"] == [
        False,
        True,
        False,
    ]
    assert (rows[0].area_name, rows[-1].area_name, rows[-1].probability) == (
        None,
        special_chars,
        None,
    )
    summary = (
        5,
        sum(row.prediction == 1 for row in rows),
        mean(row.probability for row in rows[:-1]),
    )
    assert_same_rows([row[-3:] for row in rows], [summary] * 5)

    workspace = Workspace(spark, out_dir)
    panels = {
        name: workspace.table(f"review/{name}").read().collect()
        for name in ("histogram", "trend", "map")
    }
    assert (
        sum(row.row_count for row in panels["histogram"])
        == sum(row.predictions for row in panels["trend"])
        == 4
    )
    assert {tuple(row.key) for row in panels["map"]} == set(keys[:-1])
    export_dir = workspace.export("reviewed_predictions").latest().path
    exported_df = spark.read.csv(export_dir, header=True, escape='"', multiLine=True)
    assert exported_df.columns == ["origin", "source_id", *requests.RECORD_COLUMNS]
    assert exported_df.filter("lat_grid = 'north'").count() == 1

    assert_same_rows(run_review(), rows)
    served_only = run_review(earlier=False, label=None, area=None, probability=(0, 1))
    assert [(*row[:2], row.found) for row in served_only] == [
        ("request", -3, True),
        ("request", 1, True),
    ]
