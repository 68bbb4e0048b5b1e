"""Tests for CSV ingestion and export."""

import csv
import random
import re
from datetime import date
from pathlib import Path

import pytest

from cellweek.errors import ValidationError
from cellweek.operators.requests import RECORD_COLUMNS
from cellweek.plans import hotspots, importances, ingest, predictions, profiling
from cellweek.session import DATE_FORMATS_KEY
from cellweek.sources.csv_files import read_incidents_csv
from cellweek.sources.workspace import Workspace
from cellweek.spec import REPORT_FIELDS, REPORT_HEADERS
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, plans_run, settings
from tests.tables import EDGE_CASE_NAMES, make_prediction_record, report, write_tables


def write_export(path, reports, headers=REPORT_HEADERS, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["Rpt. No", *headers])
        writer.writerows(
            [row["row_id"], *(row[REPORT_HEADERS[name]] for name in headers)]
            for row in reports
        )


def read_exported_files(spark, out_dir, name):
    """Return the records of each CSV file in the latest export, including headers."""
    export_dir = Path(Workspace(spark, out_dir).export(name).latest().path)
    contents = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_cleaned_csv_matches_cleaned_parquet(spark, tmp_path, line_end):
    names = [name for name in EDGE_CASE_NAMES if "\r" not in name] + ["N/A"]
    reports = [report(i, category=name) for i, name in enumerate(names, 1)]
    write_export(tmp_path / "csv" / "incident_reports.csv", reports, line_end=line_end)
    parquet_df = ingest.clean_incidents(
        spark, write_tables(tmp_path / "table", incident_reports=reports)
    )
    assert_same_rows(
        ingest.clean_incidents(spark, str(tmp_path / "csv")).collect(),
        parquet_df.collect(),
    )


def test_row_ids_follow_file_order_across_splits_and_files(spark, tmp_path):
    write_export(tmp_path / "b.csv", [report(i) for i in range(301, 2001)])
    write_export(tmp_path / "a.csv", [report(i) for i in range(1, 301)])
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        raw_rows = read_incidents_csv(spark, str(tmp_path)).collect()
    assert sorted((row.row_id, int(row["Rpt. No"])) for row in raw_rows) == [
        (i, i) for i in range(1, 2001)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_in_parallel_and_parsed_once(spark, tmp_path, line_end):
    rng = random.Random(5)
    # Synthetic values with quotes and line breaks, some longer than a file split.
    texts = [
        "a" + "".join(rng.choices('a ,"\\\n\n\ré', k=rng.choice([0, 3, 8, 6000])))
        for _ in range(60)
    ]
    reports = [report(i, premise=text) for i, text in enumerate(texts)]
    write_export(tmp_path / "incident_reports.csv", reports, line_end=line_end)
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.files.maxPartitionBytes": "5000"}
    ), plans_run(spark) as plans:
        cleaned_df = ingest.clean_incidents(spark, str(tmp_path))
        ingest.cleaning_report(spark, str(tmp_path)).collect()
    assert sorted(cleaned_df.select("row_id", "premise").collect()) == list(
        enumerate(texts, 1)
    )
    assert sum("from_csv" in plan and "InsertInto" in plan for plan in plans) == 1
    assert not any("Scan csv" in plan for plan in plans)
    (write_plan,) = (
        plan for plan in plans if "Scan text" in plan and "InsertInto" in plan
    )
    assert (
        len(
            list(
                Path(re.search("Arguments: file:([^,]+)", write_plan)[1]).glob("part-*")
            )
        )
        > 5
    )


def test_unescaped_quote_does_not_drop_records(spark, tmp_path):
    csv_path = tmp_path / "a.csv"
    write_export(
        csv_path,
        [report(1, premise="5 INCH PIPE"), report(2), report(3, premise="7 INCH")],
    )
    csv_path.write_text(csv_path.read_text().replace(" INCH", '"'))
    parsed_df = read_incidents_csv(spark, str(csv_path)).select("row_id", "premise")
    assert sorted(parsed_df.collect()) == [
        (1, '5" PIPE'),
        (2, "CORNER SHOP"),
        (3, '7"'),
    ]


def test_split_read_with_unescaped_quotes_matches_multiline_read(spark, tmp_path):
    rng = random.Random(6)
    # Synthetic fields, some deliberately malformed with unescaped quotes. The first file ends inside a quoted value.
    fields = [
        "a",
        '5" b',
        'c""',
        '"d,e"',
        '"f\ng"',
        '"h""\n""i\nj,"',
        '"k"l',
        '"m" n"',
        '"\n"',
        '",\n,"',
    ]
    for name, line_end, trailing_text in ("a.csv", "\n", 'o,"p\nq'), (
        "b.csv",
        "\r\n",
        "",
    ):
        records = [
            REPORT_HEADERS,
            *(rng.choices(fields, k=len(REPORT_HEADERS)) for _ in range(300)),
        ]
        (tmp_path / name).write_text(
            "".join(",".join(record) + line_end for record in records) + trailing_text,
            newline="",
        )
    with settings(
        spark, CLUSTER_LIKE_SETTINGS | {"spark.sql.files.maxPartitionBytes": "5000"}
    ), plans_run(spark) as plans:
        actual = sorted(read_incidents_csv(spark, str(tmp_path)).collect())
    assert not any("Scan csv" in plan for plan in plans)
    multiline_reader = spark.read.options(header=True, escape='"', multiLine=True)
    expected = [
        row
        for path in sorted(tmp_path.iterdir())
        for row in multiline_reader.csv(str(path)).collect()
    ]
    assert (
        actual == [(i, *row) for i, row in enumerate(expected, 1)]
        and len(actual) == 601
    )


def test_export_with_iso_dates_is_profiled_and_labelled(spark, tmp_path, out_dir):
    dates = [
        "2024-03-10T02:30:00",
        "2024-03-04",
        "03/11/2024 12:00:00 AM",
        "2024-02-30",
    ]
    write_export(
        tmp_path / "incident_reports.csv",
        [report(i, date_occ=text) for i, text in enumerate(dates)],
    )
    with settings(
        spark,
        CLUSTER_LIKE_SETTINGS | {DATE_FORMATS_KEY: "yyyy-MM-dd'T'HH:mm:ss|yyyy-MM-dd"},
    ):
        profile_df = profiling.inspect_raw_reports(
            spark, str(tmp_path), out_dir, infer=True
        )
        labels_df = hotspots.label_hotspots(spark, str(tmp_path)).select(
            "week_start", "incident_count", "hotspot"
        )
        assert sorted(labels_df.collect()) == [
            (date(2024, 3, 4), 2, 1),
            (date(2024, 3, 11), 1, 0),
        ]

    types = dict(profile_df.select("column_name", "data_type").collect())
    assert [types[name] for name in ("Rpt. No", "lat", "premise")] == [
        "bigint",
        "double",
        "string",
    ]
    workspace = Workspace(spark, out_dir)
    assert workspace.table("raw_profile/dates").read().first().unparsable_count == 1
    assert (
        workspace.table("raw_profile/numbers")
        .read()
        .filter("column_name = 'Rpt. No'")
        .first()
        .mean
        == 1.5
    )


def test_rejects_export_with_missing_column(spark, tmp_path):
    write_export(tmp_path / "a.csv", [report(1)], list(REPORT_HEADERS)[:-1])
    with pytest.raises(ValidationError, match="LON"):
        read_incidents_csv(spark, str(tmp_path))


def test_delivered_files_are_ingested_exactly_once(spark, tmp_path, out_dir):
    landing_dir = tmp_path / "inbox"
    write_export(
        landing_dir / "first.csv", [report(1), report(2, lat="NA")], line_end="\r\n"
    )
    write_export(landing_dir / "short.csv", [report(3)], list(REPORT_HEADERS)[1:])
    ingest.ingest_report_files(spark, "", out_dir, files=str(landing_dir))
    write_export(
        landing_dir / "reordered.csv",
        [report(4, premise='A "B", C')],
        list(REPORT_HEADERS)[::-1],
    )
    ingest.ingest_report_files(spark, "", out_dir, files=str(landing_dir))

    workspace = Workspace(spark, out_dir)
    actual = (
        workspace.table("delivered_reports")
        .read()
        .select("line_no", *REPORT_FIELDS)
        .collect()
    )
    expected = [
        (2, report(1)),
        (3, report(2, lat=None)),
        (2, report(4, premise='A "B", C')),
    ]
    assert_same_rows(
        actual,
        [
            (line_no, *(row[name] for name in REPORT_FIELDS))
            for line_no, row in expected
        ],
    )
    (quarantined,) = workspace.table("quarantined_lines").read().collect()
    assert quarantined.status == "bad_header" and quarantined.line_text.startswith(
        "3,1745"
    )


def test_history_export_round_trip_preserves_special_characters_and_order(
    spark, tmp_path, out_dir
):
    rng = random.Random(4)
    # Synthetic values built from the characters that CSV readers and writers treat specially.
    texts = [
        "".join(rng.choices('a ,"\\\n\r\t#\0é😀﻿', k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    history = [
        make_prediction_record(i, area_name=text) for i, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, prediction_history=history)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        round_trip_df = predictions.export_history_csv(spark, data_dir, out_dir)
    assert [
        row.area_name
        for row in sorted(round_trip_df.collect(), key=lambda row: row.position)
    ] == texts

    files = read_exported_files(spark, out_dir, "prediction_history")
    header = ["log_id", *RECORD_COLUMNS]
    assert len(files) > 1 and all(lines[0] == header for lines in files)
    assert [
        line[header.index("area_name")] for lines in files for line in lines[1:]
    ] == texts


def test_empty_history_overwrites_export_with_header_only(
    spark, small_data, empty_data, out_dir
):
    predictions.export_history_csv(spark, small_data, out_dir)
    predictions.export_history_csv(spark, empty_data, out_dir)
    assert read_exported_files(spark, out_dir, "prediction_history") == [
        [["log_id", *RECORD_COLUMNS]]
    ]


def test_top_features_are_published_in_rank_order(spark, awkward_data, out_dir):
    top_features = importances.rank_feature_importances(
        spark, awkward_data, out_dir
    ).collect()
    published = [
        line
        for lines in read_exported_files(spark, out_dir, "top_features")
        for line in lines[1:]
    ]
    assert [(int(line[0]), int(line[1])) for line in published] == sorted(
        row[:2] for row in top_features
    )

    workspace = Workspace(spark, out_dir)
    rejected_ids, summary_ids = (
        {row.forest_id for row in workspace.table(name).read().collect()}
        for name in ("refused_importance_lines", "importance_summary")
    )
    assert (
        rejected_ids
        and summary_ids == {row.forest_id for row in top_features}
        and not rejected_ids & summary_ids
    )
