"""Test the scan overhead of parsing lines into records. All test data is synthetic."""

from tests.support.session import get_input_row_count
from wardwatch.schemas import REQUESTS
from wardwatch.sources.extracts import LandingZone, read_records


def test_split_summaries_are_read_at_most_three_times(spark, tmp_path):
    file_ids = {f"{file_id}.csv": file_id for file_id in range(20)}
    text = 'header\ntwice\ntwice\n\n"two\nlines"\n"left open\n'
    for name in file_ids:
        (tmp_path / name).write_text(text)
    lines_df = LandingZone(spark, str(tmp_path)).lines(list(file_ids))

    rows_read_before = get_input_row_count(spark)
    records = read_records(lines_df, file_ids, REQUESTS).collect()
    assert get_input_row_count(spark) - rows_read_before <= len(file_ids) * (
        2 * text.count("\n") + 3
    )
    expected_per_file = [
        (1, "twice"),
        (2, "twice"),
        (3, ""),
        (4, '"two\nlines"'),
        (6, '"left open'),
    ]
    assert sorted(map(tuple, records)) == [
        (n, *row) for n in file_ids.values() for row in expected_per_file
    ]
