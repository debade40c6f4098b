"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept size taken count copies lines fingerprint vertex text_hash host n_words component_id"
    " length ids place lot grade secrets toxic row pieces _kept _copies _doc_id _text_hash"
    " _decision _deleted_lines deleted_lines"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE}ÉTÉ 中文 😀 \x1c \x00 end",
    "it's <|endoftext|>  \n\n<|startoftext|>x",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int, per_line: int = 12) -> str:
    """Generate lines of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(1100, generate_text("long", long_words))]
    rows += [(1200, generate_text("twice", 70))] * 2
    rows += [(1300, generate_text("first", 70)), (1300, generate_text("second", 80))]
    return rows + [(None, generate_text("nameless", 90)), (None, None)]


def with_conflicting_columns(df):
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def collect_linked_pairs(tiles) -> list[list[int]]:
    """Return all linked pairs in the tiles, sorted and with duplicates preserved."""
    endpoints = ((tile, *tile.linked.nonzero()) for tile in tiles)
    return sorted(
        sorted(pair) for t, i, j in endpoints for pair in zip(t.held[i], t.probes[j])
    )
