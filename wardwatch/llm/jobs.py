"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import mixing, quality
from wardwatch.llm.embedding_dedup import embedding_duplicates
from wardwatch.llm.expressions import word_count
from wardwatch.llm.html_text import with_visible_text
from wardwatch.llm.line_dedup import delete_repeated_lines
from wardwatch.llm.packing import pack
from wardwatch.llm.pieces import tokenize_into_pieces
from wardwatch.llm.secret_scan import PATTERN_KINDS, with_secrets
from wardwatch.llm.simhash import near_duplicates
from wardwatch.llm.token_counts import count_tokens
from wardwatch.llm.toxicity import SCORE_COLUMNS, train_severity, with_severity
from wardwatch.sources.scratch import leaves_only_its_result
from wardwatch.sources.tables import table_path

MIN_COSINE = 0.95
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
RECIPE = mixing.MixConfig(budget_share=1.5, max_epochs=2)
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, cluster and keep flag at cosine similarity >= 0.95."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the filters."""
    return quality.judge_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *quality.HOST_COLUMNS,
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over 1,024 tokens."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving block, list and table layout."""
    return with_visible_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its cluster at Hamming distance <= 2."""
    clusters = near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "component_id", "n_links", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for a mix 1.5 times the corpus size, capped at 2 epochs."""
    allocations = words_taken(read_table(spark, data_dir))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


@leaves_only_its_result
def words_taken(docs: DataFrame) -> DataFrame:
    """Return the ``documents`` table of the production mix plan, with sizes measured in words."""
    sizes = mixing.document_sizes(docs, word_count(F.col("text")))
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), RECIPE
    ).documents


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each tokenized document piece in the packed 2,048-token sequences."""
    return packing_manifest(read_table(spark, data_dir), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with production settings, replacing each piece's token ids with a checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_LENGTH, END_ID)
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of at least 3 lines or 50 words that occur earlier in the corpus.

    ``n_deleted_lines`` counts the lines that were fully or partially removed.
    """
    cleaned = delete_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    n_deleted_lines = F.size("deleted_lines").cast("bigint").alias("n_deleted_lines")
    return cleaned.select("doc_id", "text", n_deleted_lines)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return with_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_secrets(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labeled documents and predict every document's expected severity."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    scored = with_severity(docs, train_severity(docs, labels))
    return scored.select("doc_id", *SCORE_COLUMNS, "toxic")
