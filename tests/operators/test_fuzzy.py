"""Test fuzzy matching against a brute-force pairwise reference."""

import random

from tests.support.compare import assert_same_rows
from wardwatch.operators.fuzzy import find_closest_match


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_finds_closest_match_by_code_point_edit_distance(spark):
    rng = random.Random(11)

    def generate_words(count: int) -> set[str]:
        return {"".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(count)}

    texts = generate_words(150) | {""}
    candidates = generate_words(40)
    closest_by_text = {
        text: min((edit_distance(text, c), c) for c in candidates) for text in texts
    }

    matches_df = find_closest_match(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame([(text,) for text in candidates], "candidate string"),
        max_edits=2,
    )

    expected = [
        (text, match, edits)
        for text, (edits, match) in closest_by_text.items()
        if edits <= 2
    ]
    assert 0 < len(expected) < len(texts)
    assert_same_rows(matches_df.collect(), expected)
