"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail a rule, its remaining documents are rejected too. Failure rates
are shrunk towards a beta prior fitted to all hosts, so a few bad pages do not reject a small host.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.names import unique_column_name
from wardwatch.llm.batches import materialize_in_small_batches
from wardwatch.llm.expressions import WHITE_SPACE
from wardwatch.llm.identity import DOCUMENT_KEY, key_columns, join_on_document_key
from wardwatch.operators.joins import lookup_join
from wardwatch.sources.scratch import leaves_only_its_result, materialize

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
HOST_COLUMNS = ("host_failure_rate", "host_rejected")

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 3

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first two fields define the base rules.

    A host is rejected if its smoothed failure rate is more than ``host_certainty`` posterior
    standard deviations above both ``max_host_failure_rate`` and the corpus-wide rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.5
    min_mean_word_length: float = 2.0
    max_mean_word_length: float = 20.0
    max_host_failure_rate: float = 0.5
    host_certainty: float = 2.0

    def base_failed(self) -> Column:
        return self._too_short() | self._repetitive()

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over :data:`SIGNAL_COLUMNS`."""
        n_words = F.col("n_words")
        min_chars = self.min_mean_word_length * n_words
        max_chars = self.max_mean_word_length * n_words
        return {
            "too_short": self._too_short(),
            "repeated_words": self._repetitive(),
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(min_chars, max_chars),
        }

    def _too_short(self) -> Column:
        return F.col("n_words") < self.min_words

    def _repetitive(self) -> Column:
        return 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )


def with_rule_failures(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add :data:`SIGNAL_COLUMNS`, ``failed_rules`` and ``base_failed`` based on the full ``text``.

    Null text is treated as empty and fails as too short. Rows are evaluated independently,
    including duplicates. Existing columns are preserved unless an added column has the same name.
    """
    signals_type = pa.struct([(name, pa.int64()) for name in SIGNAL_COLUMNS])

    @F.arrow_udf(", ".join(f"{name} bigint" for name in SIGNAL_COLUMNS))
    def signals_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_signals(text.as_py() or b"") for text in texts], signals_type
        )

    signals = signals_udf(F.col("text").cast("binary"))
    failed_rules = [
        F.when(condition, name) for name, condition in rules.failures().items()
    ]
    return docs.withColumns(
        {name: signals[name] for name in SIGNAL_COLUMNS}
    ).withColumns(
        {
            "failed_rules": F.array_compact(F.array(*failed_rules)),
            "base_failed": rules.base_failed(),
        }
    )


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    shifted = [words[shift:] for shift in range(REPEAT_WINDOW)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    starts = [
        start for start, ngram in enumerate(zip(*shifted)) if ngram_counts[ngram] > 1
    ]
    return REPEAT_WINDOW + sum(min(b - a, REPEAT_WINDOW) for a, b in pairwise(starts))


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on failure rates, parameterized by mean and strength (a document pseudo-count)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit the prior to per-host ``documents`` and ``failures`` by the method of moments.

        The more overdispersed the host failure rates, the weaker the prior.
        """
        size = F.col("documents").cast("double")
        n_hosts, n_docs, n_failures, sum_squared_sizes, weighted_squared_rates = (
            host_stats.agg(
                F.count("*"),
                F.sum("documents"),
                F.sum("failures"),
                F.sum(size * size),
                F.sum(F.pow("failures", 2) / size),
            ).first()
        )
        mean = n_failures / n_docs if n_hosts else 0.0
        if n_hosts in (0, 1, n_docs) or mean in (0, 1):
            return cls(mean, STRONGEST_PRIOR)
        mean_square_between = (weighted_squared_rates - n_failures * mean) / (
            n_hosts - 1
        )
        mean_square_within = (n_failures - weighted_squared_rates) / (n_docs - n_hosts)
        if mean_square_between <= mean_square_within:
            return cls(mean, STRONGEST_PRIOR)
        effective_size = (n_docs - sum_squared_sizes / n_docs) / (n_hosts - 1)
        strength = (
            effective_size
            * mean_square_within
            / (mean_square_between - mean_square_within)
        )
        return cls(mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR))


@leaves_only_its_result
def host_verdicts(
    checked: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures`` and :data:`HOST_COLUMNS` for each ``host``.

    ``checked`` is the output of :func:`with_rule_failures`. Null hosts are excluded.
    """
    failure_count = F.count_if(F.size("failed_rules") > 0).alias("failures")
    docs_with_host = checked.filter(F.col("host").isNotNull())
    host_stats = materialize(
        docs_with_host.groupBy("host").agg(
            F.count("*").alias("documents"), failure_count
        )
    )
    prior = BetaPrior.fit(host_stats)
    posterior_strength = F.col("documents") + prior.strength
    rate = (F.col("failures") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - rules.host_certainty * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = lower_bound > max(rules.max_host_failure_rate, prior.mean)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


@leaves_only_its_result
def judge_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's key, signals, ``failed_rules``, :data:`HOST_COLUMNS` and ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. The host check is
    skipped for null hosts, and null text fails as too short. Duplicate rows each count towards
    their host's statistics. Other columns are ignored. Empty input produces an empty result.
    """
    projected = docs.select(*key_columns(), F.col(host).alias("host"), "text")
    checked = materialize_in_small_batches(
        with_rule_failures(projected, rules).drop("text")
    )
    host_results = host_verdicts(checked, rules).select("host", *HOST_COLUMNS)
    joined = lookup_join(checked, host_results, ["host"], "left").fillna(
        False, "host_rejected"
    )
    return joined.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def drop_rejected(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the documents rejected by :func:`judge_documents`, preserving all input columns.

    Rows with the same id and text are one document: if any is rejected, all are dropped.
    """
    kept_col = unique_column_name("kept", docs)
    flagged = join_on_document_key(
        docs, _find_rejected_documents(docs, host, rules), "kept", kept_col
    )
    return flagged.filter(F.col(kept_col).isNull()).drop(kept_col)


@leaves_only_its_result
def _find_rejected_documents(
    docs: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    decisions = judge_documents(docs, host, rules).select(*DOCUMENT_KEY, "kept")
    return decisions.filter(~F.col("kept")).distinct()
