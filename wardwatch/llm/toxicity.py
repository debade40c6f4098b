"""Toxicity severity scoring using ordinal regression on word and stem features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from wardwatch.sources.scratch import materialize, scratch_scope

# Word prefixes of these lengths are also used as terms, so that unseen inflections are recognized.
STEM_LENGTHS = (4, 6)
# Length normalization: features are 1 at the typical term count and scale with the inverse square
# root of the count. Clipping the count limits how much a very long text can dilute abusive terms.
FEWEST_TERMS = 50
TYPICAL_TERMS = 400
MOST_TERMS = 3600
# G-test critical value for a term to be significantly more frequent in toxic texts (p < 0.001).
G_TEST_THRESHOLD = 10.83
# A term is an abuse marker if at least this fraction of the examples containing it are toxic.
MARKER_PRECISION = 0.9

SCORE_COLUMNS = ("expected_severity", "severity_grade", "toxic_probability")

_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the severity model.

    Training uses a seeded sample of at most ``max_examples`` labelled documents and at most
    ``max_terms`` terms; together they bound the data collected to the driver. With binary labels,
    toxic examples are ranked by their abuse marker score and binned into ``toxic_grades`` grades.
    """

    max_examples: int = 30_000
    max_terms: int = 2_000
    toxic_grades: int = 3
    l1: float = 0.05
    l2: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model whose feature ``i`` is the presence of ``terms[i]``."""

    terms: list[str]
    ordinal: OrdinalModel


def extract_terms(text: str | None) -> set[str]:
    """Return the distinct lowercased words in the full text, plus their hyphen-suffixed stems."""
    words = set(_WORD_PATTERN.findall(text.lower())) if text else set()
    stems = {
        word[:length]
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return words.union([stem + "-" for stem in stems])


def train_severity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Train a model on the documents with a ``grade`` in ``labels`` (0 is clean, higher is worse).

    Labels with a null grade, null id or no matching document are ignored. If a document has several
    grades, the highest is used. With only one distinct grade the model always predicts it, and with
    no examples it always predicts 0.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, config))
        vocabulary = (
            _select_discriminative_terms(examples).limit(config.max_terms).toArrow()
        )
        terms = vocabulary["term"].to_pylist()

        @F.arrow_udf("present array<int>, all_terms int")
        def features_udf(texts: pa.Array) -> pa.Array:
            return _extract_features(texts, terms)

        training_data = examples.select(
            "lot", "grade", features_udf("text").alias("features")
        ).toArrow()

    training_data = training_data.sort_by("lot")
    feature_matrix = _to_sparse_rows(
        training_data["features"].combine_chunks(), len(terms)
    )
    grades = training_data["grade"].to_numpy()
    if set(grades) == {0, 1}:
        marker_scores = feature_matrix.times(
            vocabulary["precision"].to_numpy() >= MARKER_PRECISION
        )
        grades = _refine_grades(grades, marker_scores, config.toxic_grades)
    return SeverityModel(
        terms, fit_ordinal(feature_matrix, grades, config.l1, config.l2)
    )


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, ``severity_grade``, ``toxic_probability`` and ``toxic``.

    The grade is the median of the predicted distribution, and a grade above 0 is toxic. Null or
    empty text has no terms and gets the lowest scores. Rows are scored independently, including
    duplicates. Existing columns are preserved unless an added column has the same name.
    """

    @F.arrow_udf(
        "expected_severity double, severity_grade int, toxic_probability double"
    )
    def severity_udf(texts: pa.Array) -> pa.Array:
        ordinal = model.ordinal
        feature_matrix = _to_sparse_rows(
            _extract_features(texts, model.terms), len(model.terms)
        )
        probs = ordinal.probabilities(feature_matrix.times(ordinal.weights))
        median = ordinal.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)].astype(
            np.int32
        )
        scores = [
            probs @ ordinal.grades,
            median,
            probs[:, ordinal.grades > 0].sum(axis=1),
        ]
        return pa.StructArray.from_arrays(scores, SCORE_COLUMNS)

    scores = severity_udf("text")
    scored = docs.withColumns({name: scores[name] for name in SCORE_COLUMNS})
    return scored.withColumn("toxic", F.col("severity_grade") > 0)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_examples`` texts with their ``grade``. Only sampled texts are shuffled."""
    doc_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("grade").cast("int")).alias("grade"))
        .dropna()
    )
    sampled_labels = (
        doc_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "doc_id"))
        .orderBy("lot")
        .limit(config.max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("lot", "grade").agg(F.max("text").alias("text"))


def _select_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Select terms significantly more frequent in toxic examples, highest G statistic first."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freq, toxic_freq = Counter(), Counter()
            for text, grade in zip(batch["text"], batch["grade"].to_pylist()):
                doc_freq.update(terms := extract_terms(text.as_py()))
                toxic_freq.update(terms if grade > 0 else ())
            counts = {
                "seen": list(doc_freq.values()),
                "toxic": [toxic_freq[term] for term in doc_freq],
            }
            count_arrays = {
                name: pa.array(values, pa.int64()) for name, values in counts.items()
            }
            yield pa.record_batch(
                {"term": pa.array(list(doc_freq), pa.string()), **count_arrays}
            )

    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    doc_freq = F.col("seen")
    toxic_freq = F.col("toxic")
    null_loglik = _log_likelihood(F.lit(n_toxic), F.lit(n_examples))
    alt_loglik = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_examples - doc_freq
    )
    g_statistic = 2 * (alt_loglik - null_loglik)
    return (
        examples.mapInArrow(
            count_doc_frequencies, "term string, seen bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_freq * n_examples > doc_freq * n_toxic)
            & (g_statistic >= G_TEST_THRESHOLD)
        )
        .select(
            "term", g_statistic.alias("g"), (toxic_freq / doc_freq).alias("precision")
        )
        .orderBy(F.desc("g"), "term")
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return x_log_x(successes) + x_log_x(trials - successes) - x_log_x(trials)


def _refine_grades(
    binary_labels: np.ndarray, marker_scores: np.ndarray, toxic_grades: int
) -> np.ndarray:
    """Bin toxic examples by marker score quantile into grades from 1 up. Clean examples stay 0."""
    bin_edges = np.quantile(
        marker_scores[binary_labels == 1], np.arange(1, toxic_grades) / toxic_grades
    )
    return binary_labels * (1 + np.searchsorted(np.unique(bin_edges), marker_scores))


def _extract_features(texts: pa.Array, terms: list[str]) -> pa.StructArray:
    """Return each text's vocabulary indices (``present``) and total term count (``all_terms``)."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    vocabulary = frozenset(terms)
    term_sets = (extract_terms(text.as_py()) for text in texts)
    features_type = pa.struct(
        [("present", pa.list_(pa.int32())), ("all_terms", pa.int32())]
    )
    return pa.array(
        [
            (sorted(map(term_to_index.get, doc_terms & vocabulary)), len(doc_terms))
            for doc_terms in term_sets
        ],
        features_type,
    )


def _to_sparse_rows(features: pa.StructArray, n_features: int) -> SparseRows:
    term_indices, term_counts = features.flatten()
    row_indices = np.repeat(
        np.arange(len(term_indices)), term_indices.value_lengths().to_numpy()
    )
    scales = np.sqrt(
        TYPICAL_TERMS / term_counts.to_numpy().clip(FEWEST_TERMS, MOST_TERMS)
    )
    return SparseRows(
        row_indices, term_indices.flatten().to_numpy(), scales, n_features
    )
