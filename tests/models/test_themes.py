"""Test that theme extraction finds phrases of any length and extends only frequent ones."""

from tests.support.rows import create_table_df
from wardwatch.plans.models import themes

LONG_SUMMARY = "each night loud vans idle beside small homes while tired crews wait outside closed gates"


def test_extracts_maximal_phrases_and_single_words_once(spark):
    rows = [
        {"case_summary": text, "topic": "Noise"}
        for text in (LONG_SUMMARY, "rats", "noise")
    ] * 50
    results = themes.extract_summary_themes(
        create_table_df(spark, "service_requests", rows)
    ).collect()
    assert [(row.theme, row.mentions) for row in results] == [
        (LONG_SUMMARY, 50),
        ("rats", 50),
    ]


def test_infrequent_phrases_are_not_extended(spark, monkeypatch):
    candidates, original_count = [], themes._counted

    def count_spy(occurrences_df):
        candidates.extend(row.theme for row in occurrences_df.collect())
        return original_count(occurrences_df)

    monkeypatch.setattr(themes, "_counted", count_spy)
    rows = [([rare_word, "bin", "full", rare_word], "t", 1) for rare_word in "abcde"]
    clauses_df = spark.createDataFrame(rows, ["words", "topic", "mentions"])
    frequent_phrases = {
        row.theme for row in themes.find_frequent_phrases(clauses_df, 5).collect()
    }
    assert (
        frequent_phrases
        == {"bin", "full", "bin full"}
        == set(candidates) - set("abcde")
    )
