"""Tests for input files with unknown schemas and exports with mixed date formats. All data is synthetic."""

from datetime import datetime

from cellweek.plans.hotspots import recover_report_dates
from cellweek.plans.ingest import profile_report_files
from cellweek.sources.workspace import Workspace
from tests.support import CLUSTER_LIKE_SETTINGS, settings
from tests.tables import report, write_tables

FILES = {
    1: [
        'LAT,LAT,,"a ""b""",big',
        " +1,1.,NA,x,9223372036854775807",
        "",
        "1,2",
        '3,2,,"7",9223372036854775808',
        '"',
    ],
    2: ["only,header"],
    3: ['open,"quote', "1,2"],
    4: ["", "1"],
}

EXPECTED_PARSED_DATES = {
    "03/04/2021": ("month_first", datetime(2021, 3, 4)),
    "3/4/2021 1:02:03 pm": ("month_first", datetime(2021, 3, 4, 13, 2, 3)),
    "2021-03-05": ("iso", datetime(2021, 3, 5)),
    "2021-03-14T02:30:00": ("iso", datetime(2021, 3, 14, 2, 30)),
    "17/06/2022": ("day_first", datetime(2022, 6, 17)),
    "17/6/2022 12:30:00 AM": ("day_first", datetime(2022, 6, 17, 0, 30)),
    **dict.fromkeys([None, "", "N/A"], ("missing", None)),
    **dict.fromkeys(
        ["31/02/2021", " 03/04/2021", "03/04/2021 ", "3/4/2021 13:00:00"],
        ("unreadable", None),
    ),
    **dict.fromkeys(
        ["2021-3-5", "2021-03-05t01:00:00", "2021-03-05 24:00:00", "2021-03-05\n"],
        ("unreadable", None),
    ),
}


def test_infers_column_types_and_audits_skipped_lines(spark, tmp_path, out_dir):
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in FILES.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    data = write_tables(tmp_path / "data", report_file_lines=lines)
    rows = sorted(profile_report_files(spark, data, out_dir).collect())
    assert [(*row[:7], row.p50, *row[-3:]) for row in rows] == [
        (1, 1, "LAT", "bigint", 2, 0, 2, 2.0, None, None, None),
        (1, 2, "LAT", "double", 2, 0, 2, 1.5, None, None, None),
        (1, 3, "", None, 2, 2, 0, None, None, None, None),
        (1, 4, 'a "b"', "string", 2, 0, 1, 7.0, 2, "7", 1),
        (1, 5, "big", "double", 2, 0, 2, 2.0**63, None, None, None),
        (2, 1, "only", None, 0, 0, 0, None, None, None, None),
        (2, 2, "header", None, 0, 0, 0, None, None, None, None),
    ]
    assert sorted(
        map(tuple, Workspace(spark, out_dir).table("file_audit").read().collect())
    ) == [
        (1, True, 3, 0, 1, 2),
        (2, True, 0, 0, 0, 0),
        (3, False, 2, 2, 0, 0),
        (4, False, 2, 2, 0, 0),
    ]


def test_recovered_dates_are_included_in_cell_week_counts(spark, tmp_path, out_dir):
    reports = [
        report(row_id, date_occ=text)
        for row_id, text in enumerate(EXPECTED_PARSED_DATES)
    ]
    data = write_tables(
        tmp_path / "data",
        incident_reports=[*reports, report(99, date_occ="2021-03-06", lat="0")],
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        *rows, invalid_location_row = sorted(
            recover_report_dates(spark, data, out_dir).collect()
        )
    assert [row[1:3] for row in rows] == list(EXPECTED_PARSED_DATES.values())
    assert [row[3:] for row in rows] == [(3, 1)] * 3 + [(1, 0), (2, 0), (2, 0)] + [
        (None, None)
    ] * 11
    assert invalid_location_row[1:] == ("iso", datetime(2021, 3, 6), None, None)

    workspace = Workspace(spark, out_dir)
    audit = workspace.document("date_layouts").read()
    iso_stats = {
        "layout": "iso",
        "row_count": 3,
        "earliest": "2021-03-05 00:00:00",
        "latest": "2021-03-14 02:30:00",
    }
    assert audit["unreadable"] == 8 and iso_stats in audit["layouts"]
    assert (
        workspace.table("recovered_incidents")
        .read()
        .filter("hotspot IS NOT NULL")
        .count()
        == 6
    )


def test_ambiguous_dates_use_first_matching_format(spark, tmp_path):
    raw_dates = ["03/04/2021", "5.6.2021", "2021-03-05"]
    data = write_tables(
        tmp_path,
        incident_reports=[report(i, date_occ=text) for i, text in enumerate(raw_dates)],
    )
    rows = sorted(
        recover_report_dates(
            spark, data, layouts=["day_first", "month_first", "d.M.yyyy"]
        ).collect()
    )
    expected = [
        ("day_first", datetime(2021, 4, 3)),
        ("d.M.yyyy", datetime(2021, 6, 5)),
        ("unreadable", None),
    ]
    assert [row[1:3] for row in rows] == expected
