"""Test quality signals against a reference implementation, and host failure rate shrinkage."""

import numpy as np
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
from wardwatch.llm import jobs
from wardwatch.llm.quality import (
    BetaPrior,
    drop_rejected,
    judge_documents,
    with_rule_failures,
)

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_signals(text: str | None) -> tuple:
    words = words_of(text)
    lines = (text or "").split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated = {
        i + k
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(words_of(line)) and lines.index(line) < n
            for n, line in enumerate(lines)
        ),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_quality_signals_match_reference(spark):
    unique = [f"w{n}" for n in range(80)]
    texts = [
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx \nx\r\n#*$%&|<>!",
        " ".join(unique[:49]),
    ]
    texts += [" ".join(unique[:50]), " ".join(unique[:75] + unique[:25])]
    texts += [" ".join(unique[:74] + unique[:26])]
    rows = list(enumerate(texts)) + edge_case_rows()
    result = judge_documents(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *reference_quality_signals(text)) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", *BASE_COLUMNS).collect(), expected)
    assert [row[-1] for row in expected[3:7]] == [True, False, False, True]


def test_failed_rules_are_reported_by_name(spark):
    # The low-quality texts are synthetic.
    cases = {
        generate_text(1, 60): [],
        "few words": ["too_short"],
        "buy it now " * 30: ["repeated_words"],
        generate_text(2, 60).replace(" ", "### "): ["symbols"],
        generate_text(3, 200, per_line=200) + "\nmenu" * 5: ["repeated_lines"],
        " ".join(f"{n:030}" for n in range(60)): ["word_length"],
    }
    result = with_rule_failures(documents(spark, enumerate(cases)))
    assert {row.text: row.failed_rules for row in result.collect()} == cases
    assert get_query_plan(result).count("measure(") == 1


def test_high_failure_host_is_rejected_unless_sample_is_small(spark, any_size):
    fail_pass_counts = {"spam": (90, 10), "unlucky": (2, 1), None: (30, 2)}
    fail_pass_counts |= {f"host{n}": (n % 3, 30) for n in range(10)}
    rows = []
    for host, (n_failing, n_passing) in fail_pass_counts.items():
        texts = ["junk"] * n_failing + [
            generate_text(f"{host}{n}", 60) for n in range(n_passing)
        ]
        rows += [(len(rows) + n, text, host) for n, text in enumerate(texts)]
    result = judge_documents(documents(spark, rows)).collect()

    expected = {
        doc_id for doc_id, text, host in rows if text != "junk" and host != "spam"
    }
    assert {row.doc_id for row in result if row.kept} == expected
    rates = {row.host: row.host_failure_rate for row in result}
    assert 0.8 < rates["spam"] < 0.9 and rates["unlucky"] < 2 / 3 and rates["host0"] > 0
    assert rates[None] is None


def test_valid_documents_are_kept_when_all_hosts_have_high_failure_rates(spark):
    rows = [
        (n, "junk" if n % 10 else generate_text(n, 60), f"host{n % 3}")
        for n in range(300)
    ]
    assert drop_rejected(documents(spark, rows)).count() == 30


def test_beta_prior_is_recovered_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    hosts = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), ["documents", "failures"]
    )
    prior = BetaPrior.fit(hosts)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


def test_sample_documents_labelled_good_are_rejected_only_by_base_rules(
    spark, sample_dir
):
    good_labels = jobs.read_table(spark, sample_dir, "labels").filter("quality = 1")
    result = jobs.quality_verdicts(spark, sample_dir).join(good_labels, "doc_id")
    assert result.filter("NOT kept AND NOT base_failed").isEmpty()


def test_empty_input(spark):
    assert judge_documents(documents(spark, [])).isEmpty()
