"""Test pipeline stages individually on edge cases and end to end on injected bad documents."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous_packing
from tests.support.compare import assert_same_rows
from wardwatch.sources.scratch import materialize, get_shared_folder

STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_EDGE_CASE_ROW_COUNTS = {
    "quality_rules": 6,
    "line_dedup": 14,
    "simhash_near_dedup": 10,
}


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_input_columns(spark, name):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result = STAGES[name](spark, docs, "")
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
        "mine"
    }
    assert {row[:5] for row in rows} <= {row[:5] for row in docs.collect()}
    assert len(rows) == EXPECTED_EDGE_CASE_ROW_COUNTS.get(name, len(rows))


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_removing_inline_passage_updates_n_chars(spark):
    passage = generate_text("passage", 51, per_line=51)
    docs = documents(spark, [(1, passage), (2, f"before {passage} after")])
    row = STAGES["line_dedup"](spark, docs, "").filter("doc_id = 2").first()
    assert (row.text, row.n_chars) == ("before after", 12)


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    passage = generate_text("passage", 60, per_line=60)
    clean = {n: generate_text(n, 120) for n in range(60)} | {
        60: f"{generate_text(60, 120)}\n{passage}"
    }
    injected = {70: "too short", 71: clean[1], 72: clean[2].replace("\n", " ")}
    injected[73] = f"{passage}\n{generate_text(73, 120)}"
    injected[74] = clean[3].title()
    rows = [(n, text, "abc"[n % 3]) for n, text in (clean | injected).items()]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    outputs = {}
    for name, stage in STAGES.items():
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }
    assert ids["quality_rules"].keys() == clean.keys() | {71, 72, 73, 74}
    assert ids["line_dedup"].keys() == clean.keys() | {73, 74}
    texts = {row.doc_id: row.text for row in outputs["simhash_near_dedup"]}
    assert texts == clean | {73: generate_text(73, 120)}
    assert all(row.n_chars == len(row.text) for row in outputs["source_mixing"])
    source_counts = Counter(row.source for row in outputs["source_mixing"])
    assert dict(source_counts) == pytest.approx({"a": 42, "b": 34, "c": 17}, abs=1)
    assert ids["best_fit_packing"] == ids["source_mixing"]
    assert_contiguous_packing(outputs["best_fit_packing"], 2048)

    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), outputs["best_fit_packing"]
    )
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
