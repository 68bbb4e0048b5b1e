"""Jobs that detect drift between the training data and later test or request data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellweek.models.encoder import MAX_INDICATORS, collect_categories
from cellweek.operators import drift
from cellweek.operators.frames import union_tables
from cellweek.plans import derived
from cellweek.sources.inputs import read_table
from cellweek.sources.scratch import materialize
from cellweek.sources.workspace import Workspace
from cellweek.spec import MODEL_FEATURES


def category_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_choices: int = MAX_INDICATORS,
) -> DataFrame:
    """Save the training categories as form choices, and mark each choice as added, kept or retired."""
    train = derived.load_features(spark, data_dir).filter("split = 'train'")
    vocabulary = drift.category_vocabulary(
        train, read_table(spark, data_dir, "form_choices")
    )
    active_choices = vocabulary.filter("train_rows > 0").select("list_name", "choice")
    choices_by_field = collect_categories(
        active_choices, tuple(drift.FORM_FIELD_COLUMNS), max_choices
    )
    Workspace(spark, out_dir).document("form_choices").write(choices_by_field)
    return vocabulary


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories in test rows and requests that were not seen in training, such as renamed values."""
    categorical_columns = MODEL_FEATURES.categorical
    features_df = materialize(
        derived.load_features(spark, data_dir).select("split", *categorical_columns)
    )
    requests = read_table(spark, data_dir, "form_requests").select(
        "request_id", *categorical_columns
    )
    train = features_df.filter("split = 'train'")
    return union_tables(
        [
            drift.unseen_categories(train, df).select(lit(source).alias("source"), "*")
            for source, df in (
                ("test", features_df.filter("split = 'test'")),
                ("request", requests.distinct()),
            )
        ]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, from 0 to 1, between each feature's train and test distributions."""
    return drift.feature_drift(derived.load_features(spark, data_dir))
