"""Versioned storage for job outputs.

Every write goes to a new numbered directory and is committed by creating an empty marker file next
to it. As a result, an interrupted job leaves the previous version readable, partial writes are never
read, and a job can overwrite a table that it is reading. Nothing is deleted, and an output supports
one writer at a time. A table that was overwritten once and then appended to looks like this::

    00000001/   00000001.replace
    00000002/   00000002.replace
    00000003/   00000003.append.batch-0

A table that receives many small batches can be partitioned by its key. Each write then has a subdirectory
per partition, and a batch reads and rewrites only the partitions that contain its keys.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from cellweek.errors import (
    MissingArtifactError,
    UnreadableArtifactError,
    ValidationError,
)
from cellweek.functions.text import quoted
from cellweek.sources.csv_files import write_csv
from cellweek.sources.files import Location
from cellweek.sources.scratch import new_scratch_path

log = logging.getLogger("cellweek")

# A table or partition is compacted after this many upserts to keep reads cheap.
UPSERTS_BEFORE_REWRITE = 16

_MARKER_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<mode>replace|append|upsert|rewrite)(?:\.(?P<batch>.+))?"
)

# Partition for rows with a null key.
_DEFAULT_PARTITION = "none"

# Partition expressions. Each yields a bounded number of partitions, regardless of key cardinality.
PARTITION_BY_MONTH = "date_format(week_start, 'yyyy-MM')"
PARTITION_BY_DISTRICT = "pmod(xxhash64(round(lat_grid, 1), round(lon_grid, 1)), 64)"


def partition_by_id_range(name: str) -> str:
    """Return a partition expression that co-locates each range of 100,000 consecutive ids."""
    return f"pmod({name} DIV 100000, 256)"


class Write(NamedTuple):
    """A committed write: its directory, write mode and batch name."""

    path: str
    mode: str
    batch: str


class Output:
    """A directory of versioned writes in any format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def writes(self) -> list[Write]:
        """Return all committed writes, oldest first."""
        markers = filter(None, map(_MARKER_PATTERN.fullmatch, self.folder.names()))
        return [
            Write(
                f"{self.folder.path}/{marker['number']}",
                marker["mode"],
                unquote(marker["batch"] or ""),
            )
            for marker in markers
        ]

    def exists(self) -> bool:
        return bool(self.writes())

    def current(self) -> list[Write]:
        """Return the writes in the current snapshot: the last overwrite and all later writes."""
        writes = self.writes()
        if not writes:
            raise MissingArtifactError(f"nothing has been saved at {self.folder.path}")
        replace_indices = [
            index for index, write in enumerate(writes) if write.mode == "replace"
        ]
        return writes[max(replace_indices, default=0) :]

    def latest(self) -> Location:
        """Return the directory of the latest committed write."""
        return Location(self.spark, self.current()[-1].path)

    @contextmanager
    def writing(self, mode: str = "replace", batch: str = "") -> Iterator[Location]:
        """Yield a new version directory to write to, and commit it unless the block raises."""
        prefixes = [name.partition(".")[0] for name in self.folder.names()]
        version = 1 + max(
            (int(prefix) for prefix in prefixes if prefix.isdigit()), default=0
        )
        name = f"{version:08d}"
        yield self.folder / name
        (
            self.folder / ".".join(filter(None, [name, mode, quote(batch, safe="")]))
        ).create()


class Document(Output):
    """A small JSON document, such as a summary or a feature list."""

    def write(self, content: Any, batch: str = "") -> None:
        text = json.dumps(content, indent=2, ensure_ascii=False, default=str)
        with self.writing(batch=batch) as version_dir:
            (version_dir / "content.json").create(text)

    def read(self) -> Any:
        file = self.latest() / "content.json"
        try:
            return json.loads(file.read_text())
        except Exception as exc:
            raise UnreadableArtifactError(f"cannot read {file.path}") from exc


class Table(Output):
    """A Parquet table. ``key`` is required only by the methods that compare or update rows.

    ``part`` is a SQL partition expression over the key columns. It applies only when the table is
    created; an existing table keeps its partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        part: str | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        writes = self.writes()
        self.part = self._description(writes[-1]).get("part") if writes else part
        self._parts_of = cache(self._list_parts)

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [write.batch for write in self.writes() if write.batch]

    def read(self) -> DataFrame:
        return self._combined(
            chain.from_iterable(self._layers(self.current()).values())
        )

    def read_batches(self, *batches: str, near: DataFrame | None = None) -> DataFrame:
        """Read the rows written by the given batches, optionally pruned to the partitions of the rows in ``near``."""
        writes_by_batch = {write.batch: write for write in self.writes()}
        return self._scan(
            self._layers_near([writes_by_batch[batch] for batch in batches], near)
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that share a key with ``df``.

        Only the partitions containing those keys are read. An unpartitioned table is filtered to the
        range of the first key column in ``df``, a predicate that is pushed down to the Parquet scan.
        """
        if self.part:
            return self._combined(self._layers_near(self.current(), df))
        min_key, max_key = df.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        return self.read().filter(col(self.key[0]).between(min_key, max_key))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        return df.join(self.read_near(df), self.key, "left_anti").select(*df.columns)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), batch: str = ""
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        path = self._write(df, "replace", batch, partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .select(*map(quoted, df.columns))
        )

    def append(
        self, df: DataFrame, batch: str = "", keyless: DataFrame | None = None
    ) -> None:
        """Append rows. A named batch that is already committed is skipped.

        ``keyless`` holds additional null-key rows for the same commit; any column they lack reads as null.
        They all belong to the default partition, so they are written to it directly, without a shuffle or sort.
        """
        if batch not in self.batches():
            self._write(self._conformed(df), "append", batch, (), keyless)

    def append_new(self, df: DataFrame) -> None:
        """Append only the rows whose key is not yet in the table, which makes the write idempotent."""
        self.append(self.unseen(df))

    def upsert(self, df: DataFrame, batch: str = "") -> None:
        """Upsert rows by key, writing only the delta. A batch that is already committed is skipped."""
        if batch in self.batches():
            return
        self._write(
            self._conformed(df), "upsert" if self.exists() else "replace", batch
        )
        partition_layers = self._layers(self.current()).values()
        to_compact = [
            layer
            for layers in partition_layers
            if len(layers) > UPSERTS_BEFORE_REWRITE
            for layer in layers
        ]
        if to_compact:
            self._write(
                self._combined(to_compact), "rewrite" if self.part else "replace", ""
            )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        batch: str,
        partition_by: Sequence[str] = (),
        keyless: DataFrame | None = None,
    ) -> str:
        metadata = {"key": self.key, "part": self.part, "schema": df.schema.jsonValue()}
        if self.part:
            df = df.withColumn("_part", self._part_name()).hint("rebalance", "_part")
            partition_by = ["_part"]
        with self.writing(mode, batch) as version_dir:
            df.write.parquet(version_dir.path, partitionBy=list(partition_by) or None)
            if keyless is not None:
                null_key_dir = (
                    version_dir / f"_part={_DEFAULT_PARTITION}"
                    if self.part
                    else version_dir
                )
                keyless.write.parquet(null_key_dir.path, mode="append")
            (version_dir / "_table.json").create(json.dumps(metadata))
        return version_dir.path

    def _part_name(self) -> Column:
        return coalesce(expr(self.part).cast("string"), lit(_DEFAULT_PARTITION))

    def _list_parts(self, write: Write) -> list[str]:
        if not self.part:
            return [""]
        return [
            name
            for name in Location(self.spark, write.path).names()
            if name.startswith("_part=")
        ]

    def _layers(self, writes: Iterable[Write]) -> dict[str, list[Write]]:
        """Map each partition to its data directories (layers), oldest first. A compaction supersedes earlier ones."""
        layers = defaultdict(list)
        for write in writes:
            for partition in self._parts_of(write):
                if write.mode == "rewrite":
                    layers[partition].clear()
                layers[partition].append(
                    write._replace(path=f"{write.path}/{partition}")
                )
        return layers

    def _layers_near(
        self, writes: Iterable[Write], df: DataFrame | None
    ) -> list[Write]:
        layers = partitions = self._layers(writes)
        if self.part and df is not None:
            partitions = [
                f"_part={name}"
                for (name,) in df.select(self._part_name()).distinct().collect()
            ]
        return [layer for partition in partitions for layer in layers[partition]]

    def _scan(self, layers: Iterable[Write]) -> DataFrame:
        schema = self._schema(self.current()[-1])
        paths = [layer.path for layer in layers]
        return self.spark.read.schema(schema).parquet(*paths)

    def _combined(self, layers: Iterable[Write]) -> DataFrame:
        """Merge the layers on read. The latest upsert of a key supersedes all other rows with that key."""
        layers = list(layers)
        upserts = [layer for layer in layers if layer.mode == "upsert"]
        base_df = self._scan(layer for layer in layers if layer.mode != "upsert")
        if not upserts:
            return base_df
        key = self._description(self.current()[-1])["key"]
        updates_df = self._scan(upserts)
        latest_first_window = Window.partitionBy(*key).orderBy(
            desc("_metadata.file_path")
        )
        latest_df = updates_df.withColumn(
            "_age", row_number().over(latest_first_window)
        ).filter("_age = 1")
        unchanged_df = base_df.join(updates_df.select(*key), key, "left_anti")
        return latest_df.drop("_age").unionByName(unchanged_df)

    def _description(self, write: Write) -> dict:
        return json.loads(Location(self.spark, f"{write.path}/_table.json").read_text())

    def _schema(self, write: Write) -> StructType:
        return StructType.fromJson(self._description(write)["schema"])

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the table schema. Raise ``ValidationError`` if names or types differ."""
        writes = self.writes()
        if not writes:
            return df
        schema = self._schema(writes[-1])
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValidationError(
                f"{self.folder.path} holds {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_dtypes)


class Workspace:
    """The output directory for a set of jobs. Defaults to a scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.is_scratch = not path
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def table(
        self, name: str, key: Sequence[str] = (), part: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.path}/tables/{name}", key, part)

    def document(self, name: str) -> Document:
        return Document(self.spark, f"{self.path}/reports/{name}")

    def export(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/exports/{name}")

    def model(self, name: str) -> Output:
        return Output(self.spark, f"{self.path}/models/{name}")

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.path}/streams/{name}"

    def report(self, name: str, metrics: Any) -> None:
        """Log a job's summary metrics and save them as a JSON document."""
        log.info("%s: %s", name, metrics)
        self.document(name).write(metrics)

    def export_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Export ``df`` as CSV with a header, superseding the previous export, and return the directory."""
        with self.export(name).writing() as version_dir:
            write_csv(df, version_dir.path, partition_by)
        return version_dir.path

    def export_json(self, name: str, df: DataFrame) -> str:
        """Export ``df`` as JSON Lines, including null fields, and return the directory."""
        with self.export(name).writing() as version_dir:
            df.write.json(version_dir.path, ignoreNullFields=False)
        return version_dir.path
