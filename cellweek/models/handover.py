"""Build MLlib models from fitted parameters by saving and loading them, as they have no public constructor."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from cellweek.sources.files import Location
from cellweek.sources.scratch import new_scratch_path


def model_metadata(
    spark: SparkSession, kind: type[Model], uid: str, params: dict, **sizes: int
) -> str:
    """Return the single-line JSON metadata that MLlib stores with a saved classifier."""
    header = {
        "class": f"org.apache.spark.ml.classification.{kind.__name__}",
        "sparkVersion": spark.version,
    }
    return json.dumps(
        header
        | sizes
        | {"uid": uid, "timestamp": 0, "paramMap": params, "defaultParamMap": {}}
    )


@dataclass(frozen=True)
class ModelTables:
    """A model in MLlib's persistence format, which can be read and saved without instantiating the model."""

    kind: type[Model]
    metadata: str
    tables: Mapping[str, DataFrame]

    @classmethod
    def of(
        cls,
        kind: type[Model],
        estimator: Estimator,
        tables: Mapping[str, DataFrame],
        **sizes: int,
    ) -> "ModelTables":
        """Create an instance from the given tables and the estimator's explicitly set params."""
        params = {
            param.name: estimator.getOrDefault(param)
            for param in estimator.params
            if estimator.isSet(param)
        }
        return cls(
            kind,
            model_metadata(
                tables["data"].sparkSession, kind, estimator.uid, params, **sizes
            ),
            tables,
        )

    @classmethod
    def read(
        cls, spark: SparkSession, kind: type[Model], path: str, *table_names: str
    ) -> "ModelTables":
        """Read the metadata and named tables of the model saved at ``path``."""
        metadata = spark.read.text(f"{path}/metadata").first()[0]
        if not json.loads(metadata)["class"].endswith(f".{kind.__name__}"):
            raise ValueError(f"{path} holds no {kind.__name__}")
        return cls(
            kind,
            metadata,
            {name: spark.read.parquet(f"{path}/{name}") for name in table_names},
        )

    def save(self, path: str) -> None:
        model_dir = Location(self.tables["data"].sparkSession, path)
        (model_dir / "metadata" / "part-00000").create(self.metadata)
        for name, df in self.tables.items():
            df.write.parquet((model_dir / name).path)

    def build(self) -> Model:
        path = new_scratch_path(self.tables["data"].sparkSession)
        self.save(path)
        return self.kind.load(path)


def build_mllib_model(
    kind: type[Model],
    estimator: Estimator,
    tables: Mapping[str, DataFrame],
    **sizes: int,
) -> Model:
    """Build an MLlib model from the given tables and the estimator's params."""
    return ModelTables.of(kind, estimator, tables, **sizes).build()
