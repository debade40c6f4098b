"""Build fixed-size feature vectors with feature hashing, regardless of input cardinality."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 15


def categorical_terms(columns: Iterable[str]) -> Column:
    """Return an array with one ``name=value`` term per column. Null is a separate category."""
    return F.array(*(F.concat_ws("=", F.lit(name), name) for name in columns))


def with_features(df: DataFrame, terms: Column) -> DataFrame:
    """Add a binary ``features`` vector of hashed terms, avoiding a pass to build a vocabulary."""
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(df.withColumn("terms", terms))
