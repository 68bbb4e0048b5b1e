"""Column names, default settings and feature lists shared by all jobs."""

from dataclasses import dataclass

from cellweek.errors import ValidationError

CELL_SIZE = 0.01
HOTSPOT_QUANTILE = 0.75
FIRST_TEST_YEAR = 2024
SEED = 42

UNKNOWN_TEXT = "Unknown"
UNKNOWN_CODE = -1

CELL_KEY = ["lat_grid", "lon_grid"]
CELL_WEEK_KEY = ["week_start", *CELL_KEY]
HISTORY_FEATURES = ["lag_1", "lag_2", "lag_3", "rolling_4", "total_previous"]
PREDICTION_COLUMNS = ["prediction", "prediction_label", "probability"]

# Maps the headers in a CSV export of reports to raw column names.
REPORT_HEADERS = {
    "DATE OCC": "date_occ",
    "TIME OCC": "time_occ",
    "AREA": "area",
    "AREA NAME": "area_name",
    "Crm Cd": "category_code",
    "Crm Cd Desc": "category",
    "Premis Desc": "premise",
    "LAT": "lat",
    "LON": "lon",
}
REPORT_FIELDS = list(REPORT_HEADERS.values())

# Columns that leak the label and must never be used as model inputs.
LEAKAGE_COLUMNS = ("incident_count", "hotspot", "week_start", "week")


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered input features of a model. Features not listed as categorical are numeric."""

    names: tuple[str, ...]
    categorical: tuple[str, ...]

    def __post_init__(self) -> None:
        leaking_columns = [name for name in self.names if name in LEAKAGE_COLUMNS]
        if leaking_columns:
            raise ValidationError(
                f"these columns leak the label and cannot be inputs: {leaking_columns}"
            )
        unknown_columns = [name for name in self.categorical if name not in self.names]
        if unknown_columns:
            raise ValidationError(
                f"these categorical columns are not inputs: {unknown_columns}"
            )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categorical)


MODEL_FEATURES = FeatureSpec(
    names=(
        "year",
        "month",
        "day_of_week",
        "hour",
        "area",
        "area_name",
        *CELL_KEY,
        "dominant_category",
        "dominant_premise",
        *HISTORY_FEATURES,
    ),
    categorical=("day_of_week", "area_name", "dominant_category", "dominant_premise"),
)

# Incident attributes from a single cleaned report, excluding the exact timestamp and coordinates.
REPORT_FEATURES = [
    "year",
    "month",
    "day",
    "day_of_week",
    "hour",
    "area",
    "area_name",
    "category_code",
    "category",
    "premise",
]

SNAPSHOT_FEATURES = FeatureSpec(
    names=(*REPORT_FEATURES, *CELL_KEY),
    categorical=("day_of_week", "area_name", "category", "premise"),
)
