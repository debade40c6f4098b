"""Configuration and sample data fixtures for the corpus operator tests."""

import pytest

from tests.support.session import configured
from wardwatch.llm.embedding_dedup import VALUES_PER_BLOCK
from wardwatch.llm.simhash import FINGERPRINTS_PER_SHARD
from wardwatch.llm.token_counts import MAX_FREQUENT_PRE_TOKENS


@pytest.fixture
def as_if_huge_corpus(spark, as_if_huge):
    """Simulate a large corpus with many blocks, shards and partitions and minimal broadcasting."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.wardwatch.edgesPerTask": 200,
        VALUES_PER_BLOCK.key: 64,
        FINGERPRINTS_PER_SHARD.key: 20,
        MAX_FREQUENT_PRE_TOKENS.key: 30,
    }
    with configured(spark, overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test twice: with default settings and with the large-scale code paths forced."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge_corpus")


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")
