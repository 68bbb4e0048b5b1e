"""Tests for fitting the encoder on large datasets with low-cardinality columns."""

from fractions import Fraction
from math import sqrt
from statistics import mean, pvariance

from cellweek.models.encoder import FeatureEncoder
from cellweek.spec import FeatureSpec
from tests.support import plans_run


def test_statistics_are_exact_when_preaggregated_by_value(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 7, 3) * 1000003 AS size",
        "(34000001 + id % 11) / 1e6 AS corner",
        "int(NULL) AS hour",
    )
    with plans_run(spark) as plans:
        encoder = FeatureEncoder.fit(df, FeatureSpec(("size", "corner", "hour"), ()))
    assert all("Keys [2]: [input" in plan for plan in plans if "decimal(18,6)" in plan)
    for name in ("size", "corner"):
        values = [
            Fraction(str(value)) for (value,) in df.select(name).dropna().collect()
        ]
        assert (encoder.means[name], encoder.scales[name]) == (
            float(mean(values)),
            sqrt(pvariance(values)),
        )
    assert (encoder.means["hour"], encoder.scales["hour"]) == (0, 1)
