"""Route requests to agencies using only their summary text."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.dates import timestamp_ntz_literal
from wardwatch.functions.text import word_ngrams, words
from wardwatch.plans.models.features import with_features
from wardwatch.sources.scratch import materialize, scratch_scope

# Well below the default of 1, at which unused hash buckets would outweigh a small agency's terms.
SMOOTHING = 0.01


def route_request_to_agency(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``predicted_agency`` for requests created on or after ``cutoff`` that have a summary.

    Trains Naive Bayes on unigrams and bigrams from earlier requests. A summary with no tokens is
    assigned the most frequent agency. The prediction is null only if there is no training data.
    """
    tokenized_df = requests.filter(F.col("case_summary").isNotNull()).select(
        "case_summary",
        "case_created_dttm",
        "agency",
        words("case_summary").alias("words"),
    )
    is_before_cutoff = F.col("case_created_dttm") < timestamp_ntz_literal(cutoff)
    inference_df = tokenized_df.filter(~is_before_cutoff)

    with scratch_scope(requests.sparkSession):
        training_df = materialize(
            tokenized_df.filter(is_before_cutoff & F.col("agency").isNotNull())
            .groupBy("words", "agency")
            .agg(F.count("*").alias("weight"))
        )
        agency_indexer = StringIndexer(
            inputCol="agency", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(training_df)
        if len(agency_indexer.labels) < 2:
            default_agency = F.lit(next(iter(agency_indexer.labels), None)).cast(
                "string"
            )
            predictions_df = inference_df.withColumn("predicted_agency", default_agency)
        else:
            classifier = NaiveBayes(
                weightCol="weight",
                smoothing=SMOOTHING,
                rawPredictionCol="",
                probabilityCol="",
            )
            model = classifier.fit(
                with_features(agency_indexer.transform(training_df), _terms())
            )
            label_converter = IndexToString(
                inputCol="prediction",
                outputCol="predicted_agency",
                labels=agency_indexer.labels,
            )
            predictions_df = label_converter.transform(
                model.transform(with_features(inference_df, _terms()))
            )
    return predictions_df.select(
        "case_summary", "case_created_dttm", "agency", "predicted_agency"
    )


def _terms() -> Column:
    return word_ngrams("words", most_words=2)
