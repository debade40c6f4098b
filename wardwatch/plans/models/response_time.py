"""Predict response times for new requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.cases import response_days
from wardwatch.functions.dates import season_of, timestamp_ntz_literal
from wardwatch.functions.text import neighborhood_key
from wardwatch.plans.models.features import categorical_terms, with_features
from wardwatch.sources.scratch import materialize, scratch_scope

# Shrinkage prior: a category's effect is shrunk by half at about this many rows.
PRIOR_ROWS = 10


def predict_response_days(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` for requests created on or after ``cutoff``.

    Fits a ridge regression on log-transformed response days for requests closed before the cutoff,
    using only features available at creation time. Response times are long-tailed, so this
    estimates the typical response time rather than the much higher mean.
    """
    feature_cols = ["topic", "agency", "neighborhood_key", "season"]
    prepared_df = requests.withColumns(
        {
            "neighborhood_key": neighborhood_key("neighborhood"),
            "season": season_of("case_created_dttm"),
            "actual_days": response_days(),
        }
    )
    is_training = (F.col("case_closed_dttm") < timestamp_ntz_literal(cutoff)) & (
        F.col("actual_days") >= 0
    )
    inference_df = prepared_df.filter(
        F.col("case_created_dttm") >= timestamp_ntz_literal(cutoff)
    )

    with scratch_scope(requests.sparkSession):
        training_df = materialize(
            prepared_df.filter(is_training)
            .groupBy(*feature_cols)
            .agg(
                F.avg(F.log1p("actual_days")).alias("label"),
                F.count("*").alias("weight"),
            )
        )
        total_weight, min_label, max_label = training_df.agg(
            F.sum("weight"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            predictions_df = inference_df.withColumn(
                "prediction", F.lit(min_label or 0.0)
            )
        else:
            regression = LinearRegression(
                weightCol="weight",
                regParam=PRIOR_ROWS / total_weight,
                standardization=False,
                tol=1e-4,
            )
            model = regression.fit(
                with_features(training_df, categorical_terms(feature_cols))
            )
            predictions_df = model.transform(
                with_features(inference_df, categorical_terms(feature_cols))
            )

    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return predictions_df.select(
        "case_summary",
        "case_created_dttm",
        "topic",
        "actual_days",
        predicted_days.alias("predicted_days"),
    )
