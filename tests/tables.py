"""Small input tables for tests. All records, including malformed text, are synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from cellweek.spec import (
    HISTORY_FEATURES,
    MODEL_FEATURES,
    REPORT_FIELDS,
    REPORT_HEADERS,
)

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")

SCHEMAS = {
    "incident_reports": {
        "row_id": ID,
        "report_no": ID,
        "received_at": TIME,
        **dict.fromkeys(
            [*REPORT_FIELDS, "district", "victim_age", "address", "narrative"], TEXT
        ),
    },
    "report_file_lines": {"file_id": ID, "line_no": ID, "line_text": TEXT},
    "report_amendments": {
        "amendment_id": ID,
        "report_no": ID,
        "amended_at": TIME,
        **dict.fromkeys(["change_kind", *REPORT_FIELDS], TEXT),
    },
    "form_requests": {
        "request_id": ID,
        "session_id": ID,
        "submitted_at": TIME,
        **dict.fromkeys(MODEL_FEATURES.names, TEXT),
    },
    "api_requests": {"call_id": ID, "called_at": TIME, "payload": TEXT},
    "prediction_history": {
        "log_id": ID,
        "session_id": ID,
        **dict.fromkeys(["predicted_at", *MODEL_FEATURES.names], TEXT),
        **dict.fromkeys(["year", "month", "hour", "area", "prediction"], INT),
        **dict.fromkeys(HISTORY_FEATURES, ID),
        **dict.fromkeys(["prediction_label", "probability"], TEXT),
    },
    "holdout_scores": {
        "run_id": ID,
        "model_name": TEXT,
        "sample_id": ID,
        "week_label": TEXT,
        "area_name": TEXT,
        "actual": INT,
        "predicted": INT,
        "probability": pa.float64(),
    },
    "importance_lines": {
        "line_id": ID,
        "forest_id": ID,
        "feature": TEXT,
        "importance": TEXT,
    },
    "form_choices": {"list_name": TEXT, "choice": TEXT},
}

DEFAULT_FEATURES = {
    "year": 2024,
    "month": 3,
    "day_of_week": "Friday",
    "hour": 9,
    "area": 14,
    "area_name": "Quillmarket",
    "lat_grid": 34.1,
    "lon_grid": -117.7,
    "dominant_category": "THEFT",
    "dominant_premise": "CORNER SHOP",
    "lag_1": 3,
    "lag_2": 11,
    "lag_3": 2,
    "rolling_4": 21,
    "total_previous": 87,
}

# The last two names sort differently in code point order and UTF-16 order.
EDGE_CASE_NAMES = [
    "Quillmarket",
    "quillmarket",
    "Quillmarket ",
    'A "B", C',
    "a\\b",
    "x\ny",
    "x\r\ny",
    "\uff21",
    "😀",
]
MISSING_VALUES = [None, "", "NA", "null", "nan"]
INVALID_NUMBERS = [
    "7x",
    "34,1",
    "1d",
    "0x1p3",
    "Infinity",
    "1e999",
    "\t5",
    "5\n",
    ".",
    "-",
    "٣",
    *MISSING_VALUES,
]
EDGE_CASE_DATES = [
    "3/10/2024 2:30:00 am",
    "2/29/2024 12:5:7 Pm",
    "02/29/2023 12:00:00 AM",
    "01/18/2024 13:00:00 PM",
    "01/18/2024 00:00:00 AM",
    "01/18/2024 01:00:60 AM",
    "01/18/2024 01:00:00 AM\n",
    " 01/18/2024 01:00:00 AM",
    "01/18/0000 01:00:00 AM",
    "01/18/24 01:00:00 AM",
    "01/18/2024",
    "2024-01-18T00:00:00",
    *MISSING_VALUES,
]
EDGE_CASE_TIMES = [
    "05:30",
    "530.0",
    "-530",
    "2400",
    "123456",
    " 0 ",
    "night",
    "٥٣٠",
    *MISSING_VALUES,
]
EDGE_CASE_LOG_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-10-31 23:59:59",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-3-1 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00.5",
    "2024-03-01 10:00:00\n",
    *MISSING_VALUES,
]


def write_tables(data_dir, **tables) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name].items()))
        pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir, name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def report(row_id, day="2023-03-01", **overrides) -> dict:
    """Build a valid raw report, received one day after the incident."""
    occurred_at = datetime.fromisoformat(str(day))
    defaults = {
        "row_id": row_id,
        "report_no": row_id,
        "received_at": occurred_at + timedelta(days=1),
        "date_occ": occurred_at.strftime("%m/%d/%Y %I:%M:%S %p"),
        "time_occ": "1745",
        "area": "1",
        "area_name": "Quillmarket",
        "category_code": "100",
        "category": "THEFT",
        "premise": "CORNER SHOP",
        "lat": "34.1037",
        "lon": "-117.6962",
    }
    return defaults | overrides


def make_request(request_id, **overrides) -> dict:
    """Build a form request that passes every validation rule."""
    form_fields = {name: str(value) for name, value in DEFAULT_FEATURES.items()} | {
        "month": "March"
    }
    metadata = {
        "request_id": request_id,
        "session_id": 1,
        "submitted_at": datetime(2024, 3, 1, 9, 30),
    }
    return metadata | form_fields | overrides


def make_prediction_record(log_id, **overrides) -> dict:
    """Build a valid prediction history record."""
    metadata = {
        "log_id": log_id,
        "session_id": 1,
        "predicted_at": "2024-03-05 12:00:00",
    }
    prediction = {"prediction": 1, "prediction_label": "HOTSPOT", "probability": "0.75"}
    return (
        metadata
        | DEFAULT_FEATURES
        | {"lat_grid": "34.1", "lon_grid": "-117.7"}
        | prediction
        | overrides
    )


def make_amendment(
    amendment_id, report_no, issued_at, kind="upsert", **overrides
) -> dict:
    metadata = {
        "amendment_id": amendment_id,
        "report_no": report_no,
        "change_kind": kind,
    }
    return (
        report(0, **overrides)
        | metadata
        | {"amended_at": datetime.fromisoformat(str(issued_at))}
    )


class RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self, start, days):
        return datetime.fromisoformat(start) + timedelta(
            hours=self.randrange(24 * days)
        )

    def corner(self):
        """Return the (lat, lon) corner of a random cell in a small block of adjacent grid cells."""
        return round(34.1 + self.randrange(4) / 100, 2), round(
            -117.7 + self.randrange(3) / 100, 2
        )


def _generate_reports(rng, count):
    for row_id in rng.sample(range(10**12, 10**12 + 9 * count), count):
        occurred_at = (
            rng.moment("2022-11-14", 70 * 7)
            if row_id % 2
            else rng.moment("2023-12-01", 110)
        )
        lat, lon = rng.mostly(rng.corner(), [(34.1, -117.7)], 0.3)
        yield report(
            row_id,
            occurred_at,
            report_no=rng.mostly(rng.randrange(3 * count), [None, 7], 0.3),
            received_at=occurred_at.replace(hour=0)
            + timedelta(days=rng.choice([-1, 0, 0, 2, 9, 400])),
            time_occ=rng.mostly(str(rng.randrange(2400)), EDGE_CASE_TIMES),
            area=rng.mostly(
                rng.choice("123"), ["07", "7.9", "-7.9", "3e9", "1e1", *INVALID_NUMBERS]
            ),
            area_name=rng.choice(EDGE_CASE_NAMES[:3] + MISSING_VALUES[:2]),
            category_code=rng.mostly(
                "100", ["2147483647.5", "-2147483649", *INVALID_NUMBERS]
            ),
            category=rng.mostly(
                rng.choice(EDGE_CASE_NAMES), [f"rare {row_id}", *MISSING_VALUES]
            ),
            premise=rng.mostly(
                rng.choice(EDGE_CASE_NAMES), ["p" * 5000, *MISSING_VALUES]
            ),
            lat=rng.mostly(
                f"{lat + 0.004:.3f}",
                [str(lat), " 3.41e1 ", "0", "-0.0", "99", *INVALID_NUMBERS],
            ),
            lon=rng.mostly(
                f"{lon + 0.006:.3f}",
                [str(lon), "+117.7", "-.001", "0", *INVALID_NUMBERS],
            ),
            district=rng.choice(MISSING_VALUES),
            victim_age="40" if row_id % 997 == 0 else "adult",
            narrative=rng.mostly(None, ["n" * 30_000 + "a", "n" * 30_000 + "b"], 0.01),
        ) | rng.mostly({}, [{"date_occ": text} for text in EDGE_CASE_DATES])


def _format_csv_line(values, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\r", " ").replace("\n", " ")


def _generate_file_lines(rng):
    columns = list(REPORT_HEADERS)
    headers = [
        columns,
        ['Note, "free"', *reversed(columns)],
        columns[1:],
        [*columns, "LAT"],
        [*columns, "x", "x"],
    ]
    for file_id, header in enumerate([*headers, columns, columns]):
        quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL][file_id % 2]
        lines = [_format_csv_line(header, quoting) + ('"' if file_id == 5 else "")]
        for row in _generate_reports(rng, 40):
            line = _format_csv_line(
                [row.get(REPORT_HEADERS.get(name), '"' * 9000) for name in header],
                quoting,
            )
            malformed_lines = [
                "",
                " ",
                line + ",",
                line + '"',
                line[:20],
                'a"b' + line,
                '"a"b' + line,
            ]
            lines.append(rng.mostly(line, malformed_lines, 0.3))
        first_line_no = 2 if file_id == 6 else 1
        for line_no, line in enumerate(lines, first_line_no):
            yield {"file_id": file_id, "line_no": line_no, "line_text": line}


def _generate_amendments(rng, reports):
    for amendment_id, row in enumerate(_generate_reports(rng, 300)):
        amendment = row | {
            "amendment_id": amendment_id,
            "report_no": rng.mostly(
                rng.choice(reports[:200])["report_no"], [-1, -2, -3]
            ),
            "amended_at": datetime(2024, 6, rng.randint(1, 3)),
            "change_kind": rng.mostly(
                "upsert", ["withdraw", "withdraw", "UPSERT", None], 0.4
            ),
        }
        yield from [amendment] * rng.mostly(1, [2, 3])


def _generate_requests(rng):
    for request_id in range(300):
        lat, lon = rng.corner()
        submitted_at = rng.moment("2023-11-01", 200) + timedelta(microseconds=999_999)
        base_request = make_request(
            request_id,
            lat_grid=f"{lat:.5f}",
            lon_grid=str(lon),
            area_name=rng.choice(EDGE_CASE_NAMES),
        )
        edge_cases = [
            "0",
            "-0.5",
            "23.5",
            "25",
            "2100.1",
            "1e2",
            "1e19",
            "35",
            "-117",
            "may",
            " May",
            *INVALID_NUMBERS,
        ]
        fields = {
            name: rng.mostly(base_request[name], edge_cases, 0.03)
            for name in MODEL_FEATURES.names
        }
        submitted_at = rng.mostly(submitted_at, [datetime(2024, 3, 10, 2, 30, 0, 5)])
        yield from [
            base_request | fields | {"submitted_at": submitted_at}
        ] * rng.mostly(1, [2, 40])


def _generate_prediction_history(rng):
    for log_id in rng.sample(range(2**60, 2**60 + 5000), 600):
        lat, lon = rng.corner()
        yield make_prediction_record(
            log_id,
            session_id=rng.mostly(rng.randrange(150), [None, 1], 0.4),
            predicted_at=rng.mostly(
                str(rng.moment("2024-01-01", 260)), EDGE_CASE_LOG_TIMESTAMPS, 0.2
            ),
            area_name=rng.mostly(
                "Quillmarket", [*EDGE_CASE_NAMES, *MISSING_VALUES], 0.5
            ),
            dominant_premise=rng.choice(
                [
                    *EDGE_CASE_NAMES,
                    *MISSING_VALUES,
                    " padded ",
                    "\r",
                    '"',
                    "\\",
                    "#",
                    '\\"',
                ]
            ),
            lat_grid=rng.mostly(str(lat), ["0", "-0.0", "34.105", *INVALID_NUMBERS]),
            lon_grid=rng.mostly(str(lon), ["0", *INVALID_NUMBERS]),
            lag_1=rng.mostly(3, [None]),
            prediction=rng.mostly(rng.randrange(2), [None, 2, -1]),
            prediction_label=rng.mostly(
                "HOTSPOT", ["NOT A HOTSPOT", "hotspot", "", None], 0.3
            ),
            probability=rng.mostly(
                str(rng.randrange(21) / 20), ["1.5", "-0.5", "1e-9", *INVALID_NUMBERS]
            ),
        )


def _scores(rng):
    edge_case_labels = [
        "2024-01-09",
        "2024-02-30/x",
        "/2024-01-14",
        " 2024-01-01/x",
        "2024-1-1/x",
        *MISSING_VALUES,
    ]
    for sample_id in range(1500):
        run_id = rng.mostly(2**60 + 1, [1, 2, 3], 0.4)
        model = rng.choice(["forest", "Forest", "tree"])
        probability = rng.randrange(11) / 10 if model == "tree" else rng.random()
        row = {
            "run_id": run_id,
            "model_name": model,
            "sample_id": sample_id,
            "week_label": rng.mostly(
                rng.choice(["2024-01-01/2024-01-07", "2024-01-08/"]), edge_case_labels
            ),
            "area_name": rng.choice([*EDGE_CASE_NAMES[:3], "Unknown", "", None]),
            "actual": rng.mostly(
                1 if run_id == 1 else int(rng.random() < probability), [None, -1], 0.03
            ),
            "predicted": rng.mostly(
                int(run_id != 2 and probability > 0.5), [None, 2], 0.03
            ),
            "probability": rng.mostly(
                probability, [None, float("nan"), 1.01, -0.01, 0.0, 1.0]
            ),
        }
        yield from [row] * rng.mostly(1, [2])


def _generate_importances(rng):
    names = [f"num__{name}" for name in MODEL_FEATURES.names] + [
        f"cat__area_name_{name}" for name in EDGE_CASE_NAMES
    ]
    names += [
        " num__hour\t",
        "week",
        "cat__week_start_x",
        "cat__week_x",
        "num__hotspot",
        "cat__x_hotspot",
    ]
    importances = ["0", "-0.0", "-1", "2e-3", " .5", "10"]
    for line_id in range(600):
        forest_id = rng.mostly(0, range(1, 16), 0.7)
        invalid_rate = 0.1 if forest_id > 11 else 0
        yield {
            "line_id": line_id,
            "forest_id": forest_id,
            "feature": rng.mostly(
                rng.choice(names), [" \t", " NA ", *MISSING_VALUES], invalid_rate
            ),
            "importance": rng.mostly(
                rng.choice(importances), INVALID_NUMBERS, invalid_rate
            ),
        }


def write_edge_case_tables(data_dir, seed=7) -> str:
    """Write every table as two files with many ties, duplicates, skewed keys and malformed values."""
    rng = RandomDataGenerator(seed)
    reports = list(_generate_reports(rng, 2500))
    duplicates = [
        row | {"row_id": index, "district": "N/A"}
        for index, row in enumerate(reports[:30] * 2)
    ]
    list_names = ["area_name", "category", "premise", "colour"]
    tables = {
        "incident_reports": reports + duplicates,
        "report_file_lines": list(_generate_file_lines(rng)),
        "report_amendments": list(_generate_amendments(rng, reports)),
        "form_requests": list(_generate_requests(rng)),
        "api_requests": [
            {"call_id": index, "called_at": datetime(2024, 1, 1), "payload": payload}
            for index, payload in enumerate(
                [json.dumps(DEFAULT_FEATURES), "{}", "[", None]
            )
        ],
        "prediction_history": list(_generate_prediction_history(rng)),
        "holdout_scores": list(_scores(rng)),
        "importance_lines": list(_generate_importances(rng)),
        "form_choices": [
            {
                "list_name": rng.choice(list_names),
                "choice": rng.choice([*EDGE_CASE_NAMES, *MISSING_VALUES]),
            }
            for _ in range(50)
        ],
    }
    for file_index in (0, 1):
        write_tables(
            data_dir, **{name: rows[file_index::2] for name, rows in tables.items()}
        )
    return str(data_dir)
