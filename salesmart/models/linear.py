"""Linear models over nullable numeric and categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LABEL_HASH_BUCKETS = 256
_RIDGE_PENALTY = 1e-3


def with_features(
    df: DataFrame, numeric_features: Mapping[str, Column], labels: Sequence[str] = ()
) -> DataFrame:
    """Add a ``features`` vector column without scanning the data.

    Null numeric values are imputed as 0 with a missing indicator, so the model learns their effect.
    The categorical columns in ``labels`` are hashed, so unseen categories do not raise errors.
    """
    inputs = {}
    for name, value in numeric_features.items():
        inputs[f"_{name}"] = F.coalesce(value.cast("double"), F.lit(0.0))
        inputs[f"_no_{name}"] = value.isNull().cast("double")
    df = df.withColumns(inputs)
    input_cols = list(inputs)
    if labels:
        hasher = FeatureHasher(
            inputCols=list(labels),
            categoricalCols=list(labels),
            outputCol="_labels",
            numFeatures=_LABEL_HASH_BUCKETS,
        )
        df = hasher.transform(df)
        input_cols = [*input_cols, "_labels"]
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop(*input_cols)
    )


def estimate(train_df: DataFrame, target: Column, scoring_df: DataFrame) -> DataFrame:
    """Add a single-pass ridge regression prediction as ``estimate``; 0 without training rows."""
    examples = train_df.select(
        "features", target.cast("double").alias("label")
    ).dropna()
    if examples.isEmpty():
        return scoring_df.withColumn("estimate", F.lit(0.0))
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, predictionCol="estimate"
    )
    return regression.fit(examples).transform(scoring_df)


def chance(train_df: DataFrame, target: Column, scoring_df: DataFrame) -> DataFrame:
    """Add a logistic regression probability as ``chance``; 0.5 without training rows."""
    examples = train_df.select(
        "features", target.cast("double").alias("label")
    ).dropna()
    if examples.isEmpty():
        return scoring_df.withColumn("chance", F.lit(0.5))
    regression = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    scored = regression.fit(examples).transform(scoring_df)
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("chance")
    )
