"""Test winnowing-based line deduplication against a brute-force check of every run of lines."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows
from tests.support.session import get_query_plan
from wardwatch.llm.line_dedup import (
    MinRunLength,
    delete_repeated_lines,
    fingerprint_positions,
)
from wardwatch.llm.passages import winnow_spans


def reference_line_dedup(texts: list[str], min_run: MinRunLength) -> list[str]:
    seen, cleaned = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        deleted = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[i].strip(" \t\r") for i in nonblank_indices[start:end]
                )
                n_words = len(words_of(" ".join(run)))
                if run in seen and (
                    len(run) >= min_run.lines or n_words >= min_run.words
                ):
                    deleted.update(
                        range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                    )
                seen.add(run)
        cleaned.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted)
        )
    return cleaned


def reference_passage_dedup(texts: list[str], window: int) -> list[list[str]]:
    seen, cleaned = set(), []
    for words in map(words_of, texts):
        deleted = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                deleted.update(range(start, start + window))
            seen.add(passage)
        cleaned.append([word for i, word in enumerate(words) if i not in deleted])
    return cleaned


def run_line_dedup(spark, texts, min_run=MinRunLength()) -> list[str]:
    cleaned = delete_repeated_lines(documents(spark, enumerate(texts)), min_run)
    return [row.text for row in cleaned.orderBy("doc_id").collect()]


def generate_shuffled_texts() -> list[str]:
    rng = random.Random(7)
    pool = [generate_text(n, rng.choice([1, 2, 4, 9])) for n in range(16)] + [
        "",
        " ",
        "menu",
        " menu\r",
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(120)]
    return texts + [f"{pool[n]}\n{texts[n]}\nmenu" for n in range(15)]


@pytest.mark.parametrize(
    "shortest", [MinRunLength(1, 50), MinRunLength(3, 99), MinRunLength(5, 14)]
)
def test_line_dedup_matches_reference(spark, shortest):
    texts = generate_shuffled_texts()
    assert (
        run_line_dedup(spark, texts, shortest)
        == reference_line_dedup(texts, shortest)
        != texts
    )


def test_skewed_lines_without_broadcast_joins(spark, as_if_huge_corpus):
    texts = generate_shuffled_texts()
    min_run = MinRunLength(3, 9)
    assert run_line_dedup(spark, texts, min_run) == reference_line_dedup(texts, min_run)


def test_line_dedup_on_known_examples(spark):
    passage = generate_text("passage", 50, per_line=50)
    cases = [
        (f"footer\n{passage}\na\nb\nc", f"footer\n{passage}\na\nb\nc"),
        ("own\nfooter\na\nb", "own\nfooter\na\nb"),
        (f"intro\nfooter\n{passage}\n\nend", "intro\n\nend"),
        ("x\na\n\nb\n  c\ny", "x\ny"),
        ("ha\nha\nha\nha\nha", "ha"),
        (passage, ""),
    ]
    texts, expected = zip(*cases)
    assert run_line_dedup(spark, texts) == list(expected)


def test_removes_duplicate_passages_regardless_of_line_boundaries(spark):
    passage = generate_text("passage", 51, per_line=51)
    wrapped = generate_text("passage", 51, per_line=20)
    at_threshold, too_short = (" ".join(words_of(passage)[start:]) for start in (1, 2))
    cases = [
        (f"first {passage} seen", f"first {passage} seen", []),
        (f"title\n  😀  x {passage} y\r\nend", "title\n  😀  x y\r\nend", [1]),
        (f"intro {wrapped} outro", "intro\noutro", [0, 1, 2]),
        (
            "a\n\n" + wrapped.replace("\n", "\n\n") + "\n\nb",
            "a\n\n\nb",
            [2, 3, 4, 5, 6],
        ),
        (f"c {at_threshold}\n\n{at_threshold} d", "c\n\nd", [0, 2]),
        (f"e {too_short} f", f"e {too_short} f", []),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    cleaned = delete_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(row.text, row.deleted_lines) for row in cleaned] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize("window", [7, 50])
def test_passage_dedup_matches_reference(spark, as_if_huge_corpus, window):
    rng = random.Random(11)
    sources = [words_of(generate_text(n, 400)) for n in range(12)]
    sources += [["ha"] * 90, ["to", "and", "fro"] * 40, rng.choices("ab", k=400)]
    texts = []
    for _ in range(80):
        words = []
        for source in rng.choices(sources, k=rng.randint(0, 4)):
            words += source[rng.randrange(len(source)) :][: rng.randint(1, 3 * window)]
        texts.append(
            "".join(word + rng.choice([" "] * 9 + ["\n", "\t "]) for word in words)
        )
    texts.append("tick tock " * 26)
    actual = list(
        map(words_of, run_line_dedup(spark, texts, MinRunLength(window, window)))
    )
    assert (
        actual == reference_passage_dedup(texts, window) != list(map(words_of, texts))
    )


def test_fingerprint_count_matches_expected_winnowing_density(spark):
    docs = documents(spark, [(1, generate_text(1, 9000, per_line=3))])
    assert fingerprint_positions(docs, MinRunLength(9, 999)).count() == pytest.approx(
        600, rel=0.15
    )


def test_text_with_many_lines_is_hashed_once(spark):
    text = "the same line\n" * 100_000
    positions = fingerprint_positions(documents(spark, [(1, text)]), MinRunLength())
    _, per_position_plan = get_query_plan(positions).split(") Generate")
    assert "xxhash64(text" not in per_position_plan
    assert run_line_dedup(spark, [text]) == ["the same line\n"]


def test_edge_case_rows_are_unchanged(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows(long_words=200_000))
    )
    cleaned = delete_repeated_lines(docs, name="gone")
    assert_same_rows(cleaned.drop("gone").collect(), docs.collect())
    assert delete_repeated_lines(docs.limit(0)).isEmpty()


def test_keeps_one_copy_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 40_000)
    rows = [(1, text), (None, text), (2, "a\nb\nc\nx"), (2, "a\nb\nc\ny")]
    cleaned = delete_repeated_lines(documents(spark, rows)).selectExpr(
        "doc_id", "length(text)"
    )
    assert_same_rows(cleaned.collect(), [(None, len(text)), (1, 0), (2, 7), (2, 1)])


def test_word_winnowing_uses_codegen_and_a_single_lambda(spark, capsys):
    spans = winnow_spans(documents(spark, [(1, generate_text(1, 9000))]), 50)
    assert get_query_plan(spans).count("lambdafunction") == 1
    spans.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert 0 < max(map(int, method_sizes)) < 8000
    covered = [pos for row in spans.collect() for pos in range(row.first, row.last + 1)]
    assert sorted(covered) == list(range(9000 - 49))


def test_frequent_text_is_kept_in_all_rows_of_first_document(spark, as_if_huge_corpus):
    text = f"{generate_text('common', 70, per_line=70)}\na\nb\nc"
    docs = documents(spark, [(doc_id, text) for doc_id in range(20)] * 2)
    cleaned = delete_repeated_lines(docs).select("doc_id", "text").collect()
    assert_same_rows(
        cleaned, [(doc_id, "" if doc_id else text) for doc_id in range(20)] * 2
    )
