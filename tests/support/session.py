"""Helpers for temporary Spark config overrides and query plan inspection."""

import io
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from wardwatch.sources.scratch import get_shared_folder


@contextmanager
def configured(spark, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_and_assert_cleanup(job, spark, data_dir: str):
    """Run the job and return its result, asserting that no unreferenced scratch tables remain."""
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    result_df = job(spark, data_dir)
    remaining = {
        path.name
        for path in set(shared_dir.iterdir()) - paths_before
        if path.name[:4] != "job-"
    }
    input_files = " ".join(result_df.inputFiles())
    assert [name for name in remaining if name not in input_files] == [] and len(
        remaining
    ) <= 2
    return result_df


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_input_row_count(spark) -> int:
    """Return the number of rows this session has read from files so far."""
    sources = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
    )
    return sources.head().metricRegistry().counter("recordsRead").getCount()
