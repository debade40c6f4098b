"""Test secret scanning against Python regular expressions and a naive entropy calculation.

All credentials in this file are fake.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.session import get_query_plan
from wardwatch.llm import jobs
from wardwatch.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    with_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Zr2LxV9mKc4TnB8wYd3HsF6jPg"


def reference_secret_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, match.end())
        for rank, (_, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(
        f"{PATTERNS[rank][0]}:{start}:{end}" for start, rank, end in spans
    )
    counts = Counter(rank for _, rank, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def collect_findings(spark, texts, **options) -> list[list[tuple]]:
    scanned = with_secrets(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [
        [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in scanned.collect()
    ]


def test_pattern_findings_match_python_regex(spark, tmp_path):
    rng = random.Random(8)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "to\N{KELVIN SIGN}en",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
    ]
    parts += [
        "😀",
        "é",
        "abc",
        "AKIA",
        "ZX81QW55",
        "0f3a9c1e77b2",
        "token=",
        "secret = ",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    texts += [
        "token=token = abcdefg",
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "a" * 23,
        "a" * 24,
    ]
    texts += ["😀 token=abcdef " * 5000]
    rows = list(enumerate(texts)) + edge_case_rows()
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = jobs.secret_findings(spark, str(tmp_path)).collect()

    assert_same_rows(
        [row[:5] for row in findings],
        [(n, *reference_secret_scan(text)) for n, text in rows],
    )
    for row in findings:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("entropy")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(9)
    window_size = characters.window
    runs = [characters.alphabet[0] * window_size]
    for length in [window_size, window_size + 1, 50, 300, 20_000] * 4:
        runs.append(
            "".join(rng.choices(characters.alphabet[rng.randrange(20) :], k=length))
        )
    docs = documents(spark, enumerate(runs))
    for run, bits in docs.select(
        "text", max_window_entropy(F.col("text"), characters)
    ).collect():
        windows = (run[i : i + window_size] for i in range(len(run) - window_size + 1))
        assert bits == pytest.approx(max(map(entropy, windows)), abs=1e-8)


def test_detects_high_entropy_strings_without_keyword(spark):
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    texts = [f"😀 use {RANDOM_KEY}.", padded, "id 9F3A07C1E5B2D8640AEC"]
    key_findings, padded_findings, hex_findings = collect_findings(spark, texts)
    assert key_findings == [("entropy_base64", RANDOM_KEY)]
    assert padded_findings == [("entropy_base64", padded)]
    assert ("entropy_hex", "9F3A07C1E5B2D8640AEC") in hex_findings


def test_detects_nearly_all_random_keys(spark):
    rng = random.Random(10)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=32))
        for char_class in CHARACTER_CLASSES * 300
    ]
    assert sum(map(bool, collect_findings(spark, keys))) >= 0.99 * len(keys)


def test_detects_short_and_single_case_keys(spark):
    rng = random.Random(11)
    letter_sets = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters,
        "abcdef",
    ]
    specs = [
        (letters + string.digits, length)
        for letters in letter_sets
        for length in (16, 19, 20, 24)
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in specs * 500
    ]
    detections = Counter(
        spec for spec, spans in zip(specs * 500, collect_findings(spark, keys)) if spans
    )
    for alphabet, length in specs:
        min_recall = 0.97 if len(alphabet) == 36 else 0.9
        assert detections[alphabet, length] >= min_recall * 500, (alphabet, length)


def test_short_keys_are_reported_once_and_short_words_are_ignored(spark):
    keys = [RANDOM_KEY[:length] for length in (16, 19, 20)]
    assert collect_findings(spark, keys) == [[("entropy_base64", key)] for key in keys]
    assert not any(
        collect_findings(spark, ["incomprehensibly", "QuickBrownFoxJumps", "a1" * 8])
    )


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "3f2c8e1a-9b47-4d05-a6e3-7c1f0b8d2954",
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/v2/quickly_jumping-zebra/2031",
        "abcdefghijklmnopqrstuvwxyzABCDEF",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(collect_findings(spark, false_positives))
    assert all(collect_findings(spark, false_positives, allow_list=[]))
    assignment = f"token={RANDOM_KEY}"
    assert collect_findings(spark, [assignment], allow_list=[RANDOM_KEY]) == [
        [("assign", assignment)]
    ]


def test_scan_is_single_pass_without_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_query_plan(jobs.secret_findings(spark, sample_dir))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all") == 3 + len(CHARACTER_CLASSES)


def test_empty_input(spark):
    assert with_secrets(documents(spark, [])).isEmpty()
