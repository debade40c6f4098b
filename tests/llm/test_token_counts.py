"""Test pre-tokenization and token counts against running the tokenizer on unsplit texts."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from wardwatch.llm import jobs
from wardwatch.llm.pretokens import encode_pre_tokens, load_tokenizer, build_splitter
from wardwatch.llm.token_counts import count_tokens

FRAGMENTS = [
    *"aZ9 \n\t\r\v.,'!<|>_=é中İΣ²😀\x00\x1c\x85\xa0",
    *(
        "'s",
        "'ll",
        "  ",
        "\n\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "word",
    ),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
        "\N{LINE SEPARATOR}",
    ),
]


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_splitting_preserves_token_ids(name):
    tokenizer = load_tokenizer(jobs.tokenizer_path(name))
    code_points = [*range(0x3400), *range(0xA000, 0xAC20), *range(0xF900, 0x10100)]
    texts = generate_fuzz_texts(20_000) + [
        f"a{c}a 1{c}1 .{c}. {c} \n{c}" for c in map(chr, code_points)
    ]
    pre_tokens = build_splitter(tokenizer).split(pa.array(texts))
    token_ids = [
        encoding.ids
        for encoding in encode_pre_tokens(tokenizer, pre_tokens.distinct.to_pylist())
    ]
    for i, expected in enumerate(encode_pre_tokens(tokenizer, texts)):
        codes = pre_tokens.codes[pre_tokens.offsets[i] : pre_tokens.offsets[i + 1]]
        assert [
            token_id for code in codes for token_id in token_ids[code]
        ] == expected.ids, texts[i]


def test_plain_text_split_matches_tokenizer_pre_tokens():
    splitter = build_splitter(
        load_tokenizer(jobs.tokenizer_path(jobs.COUNTING_TOKENIZER))
    )
    pre_tokens = splitter.split(pa.array(["So, été 42x été...", None, "", "So"]))
    assert pre_tokens.distinct.to_pylist() == ["So", ",", " été", " 42", "x", "..."]
    assert pre_tokens.codes.tolist() == [0, 1, 2, 3, 4, 2, 5, 0]
    assert pre_tokens.offsets.tolist() == [0, 7, 7, 7, 8]


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="merges across"):
        build_splitter(Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])))


def test_counts_match_tokenizer(spark, any_size):
    path = jobs.tokenizer_path(jobs.COUNTING_TOKENIZER)
    texts = (
        generate_fuzz_texts(300)
        + [generate_text(n, 200) for n in range(30)]
        + ["x" * 50_000]
    )
    rows = list(enumerate(texts)) + edge_case_rows()
    encode = Tokenizer.from_file(path).encode
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)), path)
    assert_same_rows(counts_df.collect(), expected)


def test_flags_only_documents_above_token_limit(spark, tmp_path):
    rows = [(size, " a" * size) for size in (1024, 1025)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    counts_df = jobs.document_token_counts(spark, str(tmp_path))
    assert_same_rows(
        counts_df.collect(), [(1024, 2048, 1024, False), (1025, 2050, 1025, True)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows), jobs.tokenizer_path(jobs.COUNTING_TOKENIZER)
    )
    assert_same_rows(counts_df.collect(), [(doc_id, 0, 0) for doc_id, _ in rows])
