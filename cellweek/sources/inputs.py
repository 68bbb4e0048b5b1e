"""Input table readers. Each table is a file or directory named ``NAME.parquet`` in the data directory."""

import re
from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, substring_index, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweek.errors import ValidationError
from cellweek.session import get_date_formats
from cellweek.sources.csv_files import read_incidents_csv
from cellweek.sources.files import Location
from cellweek.sources.scratch import materialize
from cellweek.spec import MODEL_FEATURES, REPORT_FIELDS

# Column names and types for each streaming source.
STREAM_COLUMNS = {
    "incident_reports": {
        "row_id": "bigint",
        "report_no": "bigint",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(
            [*REPORT_FIELDS, "district", "victim_age", "address", "narrative"], "string"
        ),
    },
    "form_requests": {
        "request_id": "bigint",
        "session_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **dict.fromkeys(MODEL_FEATURES.names, "string"),
    },
    "prediction_history": {
        "session_id": "bigint",
        "predicted_at": "string",
        "prediction": "int",
        "probability": "string",
    },
}

# These columns are only passed through to quarantine tables, so input files may omit them.
OPTIONAL_COLUMNS = {"report_no", "district", "victim_age", "address", "narrative"}


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table, optionally selecting ``columns``. Missing columns raise instead of reading as null."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    if columns is None:
        return df
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValidationError(f"{table_name} must have the columns {missing_columns}")
    return df.select(*columns)


def get_files_version(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files at ``path``, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    path_suffix = substring_index("path", "/", -2)
    return files_df.agg(
        F.hex(zeroifnull(bit_xor(xxhash64(path_suffix, "length", "modificationTime"))))
    ).first()[0]


def _find_reports_path(spark: SparkSession, data_dir: str) -> str | None:
    paths = (
        f"{data_dir}/incident_reports.{extension}" for extension in ("parquet", "csv")
    )
    return next((path for path in paths if Location(spark, path).exists()), None)


def get_reports_version(spark: SparkSession, data_dir: str) -> str | None:
    """Return a fingerprint of the raw report files and configured date formats, or None if there are no reports."""
    path = _find_reports_path(spark, data_dir)
    return (
        path
        and sha256(
            f"{get_files_version(spark, path)} {get_date_formats(spark)}".encode()
        ).hexdigest()[:16]
    )


@cache
def _materialize_csv_export(spark: SparkSession, path: str, version: str) -> DataFrame:
    return materialize(read_incidents_csv(spark, path))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw reports: the Parquet table, or else an export named ``incident_reports.csv``.

    An export is parsed once per session and version, and read as Parquet from then on.
    """
    path = _find_reports_path(spark, data_dir)
    if path and path.endswith(".csv"):
        return _materialize_csv_export(spark, path, get_files_version(spark, path))
    return read_table(spark, data_dir, "incident_reports")


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read an input table as a file stream with an explicit schema."""
    column_types = STREAM_COLUMNS[table_name]
    table_location = Location(spark, f"{data_dir}/{table_name}.parquet")
    if any(not entry.startswith(("_", ".")) for entry in table_location.names()):
        read_table(
            spark,
            data_dir,
            table_name,
            [column for column in column_types if column not in OPTIONAL_COLUMNS],
        )
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # A file stream requires a directory or a glob, and a glob also matches a single-file table.
    escaped_dir = re.sub(r"[\[\]{}*?]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{table_name}.{{parquet}}")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so Spark can read it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
