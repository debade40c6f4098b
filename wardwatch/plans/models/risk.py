"""Predict the probability that an accident involves a cyclist or pedestrian."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.dates import season_of, timestamp_ntz_literal
from wardwatch.functions.text import neighborhood_key
from wardwatch.plans.models.features import categorical_terms, with_features
from wardwatch.sources.scratch import materialize, scratch_scope

# Precision (inverse variance) of the prior on each log-odds coefficient.
PRIOR_PRECISION = 20


def predict_vulnerable_road_user_risk(
    accidents: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``risk`` and the nullable ``involved`` label for accidents on or after ``cutoff``.

    Fits a logistic regression on type, location and time features, using earlier accidents whose
    bicycle and pedestrian indicators yield a non-null label.
    """
    occurred_at = F.col("first_occurrence_date")
    feature_cols = {
        "kind": F.lower(F.trim("offense_type_id")),
        "district": F.col("district_id"),
        "neighborhood_key": neighborhood_key("neighborhood_id"),
        "season": season_of(occurred_at),
        "hour": F.hour(occurred_at),
    }
    involved = (F.col("bicycle_ind") > 0) | (F.col("pedestrian_ind") > 0)
    prepared_df = accidents.withColumns({**feature_cols, "involved": involved})
    inference_df = prepared_df.filter(occurred_at >= timestamp_ntz_literal(cutoff))

    with scratch_scope(accidents.sparkSession):
        training_df = materialize(
            prepared_df.filter(
                (occurred_at < timestamp_ntz_literal(cutoff))
                & F.col("involved").isNotNull()
            )
            .groupBy(*feature_cols, F.col("involved").cast("double").alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        weight_by_label = dict(training_df.groupBy("label").sum("weight").collect())
        total_weight = sum(weight_by_label.values())
        if len(weight_by_label) < 2:
            predictions_df = inference_df.withColumn(
                "risk", F.lit((weight_by_label.get(1.0, 0) + 1) / (total_weight + 2))
            )
        else:
            regression = LogisticRegression(
                weightCol="weight",
                regParam=PRIOR_PRECISION / total_weight,
                standardization=False,
                tol=1e-4,
            )
            model = regression.fit(
                with_features(training_df, categorical_terms(feature_cols))
            )
            predictions_df = model.transform(
                with_features(inference_df, categorical_terms(feature_cols))
            )
            predictions_df = predictions_df.withColumn(
                "risk", vector_to_array("probability")[1]
            )
    return predictions_df.select(
        "incident_id", "offense_type_id", occurred_at, "involved", "risk"
    )
