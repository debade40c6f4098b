"""Theme extraction from free-text summaries: frequent collocations not found in any topic name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.text import word_ngrams, words
from wardwatch.operators.joins import lookup_join
from wardwatch.operators.stacking import union_all
from wardwatch.sources.scratch import leaves_only_its_result, materialize

# Phrases never span punctuation, a dash, or a labeled number such as "ref 4711" or "no. 12".
CLAUSE_DELIMITER_PATTERN = r'(?<!\p{L})\p{L}++\.? #?\d+|[.,;:!?()"\n]| - '
MIN_MENTIONS = 5
# At every split point, a collocation must account for this share of the rarer part's mentions.
MIN_COHESION = 0.25
# A phrase is a fragment if the collocations that extend it account for this share of its mentions.
FRAGMENT_SHARE = 0.8
# A theme is classified as a problem if at least this share of its mentions belongs to one topic.
PROBLEM_SHARE = 0.5
# English stop words, excluded from single-word themes.
STOP_WORDS = (
    "a all an and are as at be but by for from has have i in is it my no not of on or our the this"
    " to was we with"
).split()


def extract_summary_themes(requests: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return the collocations found in at least one in ``one_in`` clauses, with their main topic.

    A theme of ``kind`` ``problem``, such as "trash still out", is a candidate subtopic of
    ``main_topic``. A ``remark``, such as "near the school", is spread across topics.
    A theme has one or more words, with no maximum length.
    """
    return _find_themes(requests, one_in).orderBy("kind", F.desc("mentions"), "theme")


@leaves_only_its_result
def _find_themes(requests: DataFrame, one_in: int) -> DataFrame:
    clauses = materialize(
        requests.select(
            "topic",
            F.explode(F.split("case_summary", CLAUSE_DELIMITER_PATTERN)).alias(
                "clause"
            ),
        )
        .groupBy(words("clause").alias("words"), "topic")
        .agg(F.count("*").alias("mentions"))
        .filter(F.size("words") > 0)
    )
    (total_mentions,) = clauses.agg(F.sum("mentions")).first()
    frequent_phrases = find_frequent_phrases(
        clauses, max((total_mentions or 0) / one_in, MIN_MENTIONS)
    )
    splits = _split_phrases(frequent_phrases)
    collocations = (
        splits.groupBy("theme", "cut")
        .agg(F.max("share").alias("share"))
        .groupBy("theme")
        .agg(F.min("share").alias("cohesion"))
        .filter(F.col("cohesion") >= MIN_COHESION)
    )
    # Extensions with the same length and side are mutually exclusive, so their shares are additive.
    fragments = (
        splits.join(collocations, "theme")
        .groupBy("half", "side", "length")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= FRAGMENT_SHARE)
    )
    topic_phrases = (
        clauses.select("topic")
        .distinct()
        .withColumn("words", words("topic"))
        .select(F.explode(word_ngrams("words", F.size("words"))))
    )
    excluded_phrases = fragments.select(F.col("half").alias("theme")).union(
        topic_phrases
    )
    kind = F.when(F.col("main_topic_share") >= PROBLEM_SHARE, "problem").otherwise(
        "remark"
    )
    is_content_word = ~F.col("theme").contains(" ") & ~F.col("theme").isin(STOP_WORDS)
    candidates = collocations.select("theme").union(
        frequent_phrases.select("theme").filter(is_content_word)
    )
    return (
        frequent_phrases.join(candidates, "theme", "left_semi")
        .join(excluded_phrases, "theme", "left_anti")
        .select(kind.alias("kind"), *frequent_phrases.columns)
    )


def find_frequent_phrases(clauses: DataFrame, min_mentions: float) -> DataFrame:
    """Return the phrases of any length that occur in at least ``min_mentions`` clauses.

    Starting from single words, each iteration doubles the maximum length. Pruning is Apriori-style:
    a phrase is counted only if its prefix and suffix were frequent in the previous iteration, and
    clauses with no candidates are dropped.
    """
    active_clauses = clauses.withColumn("starts", F.sequence(F.lit(1), F.size("words")))
    candidates = F.array_distinct("words")
    max_length = 1
    results = []
    while True:
        phrase_counts = _counted(
            active_clauses.withColumn("theme", F.explode(candidates))
        )
        results.append(
            materialize(phrase_counts.filter(F.col("mentions") >= min_mentions))
        )
        active_clauses = materialize(
            _find_frequent_phrase_starts(active_clauses, results[-1], max_length)
        )
        if active_clauses.isEmpty():
            return union_all(results)
        candidates = _candidate_phrases(max_length)
        max_length = 2 * max_length


def _phrase(start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _find_frequent_phrase_starts(
    clauses: DataFrame, frequent_phrases: DataFrame, length: int
) -> DataFrame:
    """Return the clauses with at least two ``starts`` of frequent phrases of ``length`` words."""
    occurrences = (
        clauses.withColumn("start", F.explode("starts"))
        .filter(F.col("start") + length - 1 <= F.size("words"))
        .withColumn("theme", _phrase(F.col("start"), length))
        .drop("starts")
    )
    return (
        lookup_join(
            occurrences, frequent_phrases.select("theme"), ["theme"], "left_semi"
        )
        .groupBy("words", "topic", "mentions")
        .agg(F.collect_list("start").alias("starts"))
        .filter(F.size("starts") > 1)
    )


def _candidate_phrases(length: int) -> Column:
    """Build candidates from adjacent or overlapping pairs of frequent ``length``-word phrases."""

    def phrases_starting_at(start: Column) -> Column:
        suffix_starts = F.filter(
            "starts", lambda pos: pos.between(start + 1, start + length)
        )
        return F.transform(
            suffix_starts, lambda pos: _phrase(start, pos - start + length)
        )

    return F.array_distinct(F.flatten(F.transform("starts", phrases_starting_at)))


def _counted(uses: DataFrame) -> DataFrame:
    by_topic = uses.groupBy("theme", "topic").agg(F.sum("mentions").alias("uses"))
    return by_topic.groupBy("theme").agg(
        F.sum("uses").alias("mentions"),
        F.count("topic").alias("topics"),
        F.min_by("topic", F.struct(-F.col("uses"), "topic")).alias("main_topic"),
        (F.max("uses") / F.sum("uses")).alias("main_topic_share"),
    )


def _split_phrases(frequent_phrases: DataFrame) -> DataFrame:
    """Return each phrase's prefixes and suffixes, with the phrase's ``share`` of their mentions."""

    def subphrase(word_count: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("theme"), F.lit(" "), word_count
        )

    length, split_pos = F.col("length"), F.col("cut")
    splits = (
        frequent_phrases.select(
            "theme", "mentions", F.size(F.split("theme", " ")).alias("length")
        )
        .filter(length > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
        .select(
            "*",
            F.posexplode(
                F.array(subphrase(split_pos), subphrase(split_pos - length))
            ).alias("side", "half"),
        )
    )
    subphrase_counts = frequent_phrases.select(
        F.col("theme").alias("half"), F.col("mentions").alias("uses")
    )
    return splits.join(subphrase_counts, "half").withColumn(
        "share", F.col("mentions") / F.col("uses")
    )
