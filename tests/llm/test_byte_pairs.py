"""Test token counts against the tokenizers library, and encoding and decoding against tiktoken."""

import base64
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from minutebook.llm import queries
from minutebook.llm.bpe_codec import decode, encode
from minutebook.llm.byte_pairs import (
    SPLIT_PATTERN,
    BoundedCache,
    resolve_vocabulary_path,
)
from minutebook.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    read_document_texts,
    create_df,
)
from tests.support.compare import assert_rows, rows

FRAGMENTS = [" ", "  ", "\n", "\u00a0", "'", "s", "ll", "the", "a", "é", "7", "!", "😀"]
SPECIAL_TOKEN = "<|endoftext|>"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return resolve_vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return resolve_vocabulary_path(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def counter(tokenizer_file) -> TokenCounter:
    return TokenCounter(tokenizer_file)


@pytest.fixture(scope="module")
def library_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def library_ids(ranks_file):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    codec = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: codec.encode_ordinary(text or "")


tricky_texts = st.lists(st.sampled_from([*FRAGMENTS, SPECIAL_TOKEN]), max_size=12).map(
    "".join
)


@settings(deadline=None, max_examples=300)
@given(st.lists(tricky_texts, max_size=4))
def test_token_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_count_tokens_handles_edge_cases(spark, tokenizer_file, library_count):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 30_000,
        " " * 5000,
        random_text(1, 50_000),
    ]
    df = documents(spark, texts).selectExpr(
        "bigint(NULL) doc_id", "text", "'mine' n_tokens"
    )
    counts = count_tokens(df, tokenizer_file)
    expected = [
        (text, len((text or "").encode()), library_count(text)) for text in texts
    ]
    assert_rows(counts.select("text", "n_bytes", "n_tokens"), expected)
    assert "Exchange" not in get_executed_plan(counts)
    assert count_tokens(df.limit(0), tokenizer_file).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_vocabulary_path("word_bpe_49k.json"))


def test_cache_respects_max_entries(monkeypatch):
    monkeypatch.setattr(BoundedCache, "MAX_ENTRIES", 10)
    cache = BoundedCache(len)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 10


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(32_768, 512), (31, 23), (7, 7), (3, 2)]
)
def test_token_ids_are_independent_of_chunk_size(
    spark, ranks_file, library_ids, chunk_chars, overlap
):
    mixed_texts = [
        "".join(
            FRAGMENTS[int(word[1:].rstrip("."))]
            for word in random_text(seed, 25, 13).split()
        )
        for seed in range(150)
    ]
    long_word = f"before {'z' * (chunk_chars + 2 * overlap)} after"
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        long_word,
        random_text(1, chunk_chars),
        "'ll" * 40,
    ]
    encoded = encode(documents(spark, texts), ranks_file, chunk_chars, overlap)
    expected = [
        (doc_id, library_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(rows(decode(encoded, ranks_file))) == expected


def test_encode_handles_duplicates_null_ids_and_empty_input(
    spark, ranks_file, library_ids
):
    df = create_df(
        spark,
        [
            (1, "the same row twice", 5),
            (1, "the same row twice", 5),
            (None, "no id", None),
        ],
        "doc_id int, text string, start int",
    )
    assert rows(encode(df, ranks_file, 8, 8)) == [
        (1, library_ids("the same row twice"))
    ]
    assert decode(encode(df.limit(0), ranks_file), ranks_file).count() == 0


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(
    spark, ranks_file, library_ids
):
    partial_char_ids = library_ids("😀")[:1]
    sequences = [
        partial_char_ids,
        [],
        None,
        [5, None],
        [5, -1],
        [10**6],
        library_ids("fine"),
    ]
    df = create_df(
        spark, list(enumerate(sequences)), "decoded int, token_ids array<int>"
    )
    decoded = [
        value for (value,) in rows(decode(df.coalesce(1), ranks_file), "decoded")
    ]
    assert decoded == [b"\xf0\x9f\x98", b"", None, None, None, None, b"fine"]


def test_queries_match_reference_on_sample_data(
    spark, sample_dir, library_count, library_ids
):
    expected_counts, expected_round_trips = [], []
    for doc_id, text in read_document_texts(sample_dir).items():
        n_tokens, ids = library_count(text), library_ids(text)
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 1024))
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        ]
        expected_round_trips.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_counts(spark, sample_dir), expected_counts)
    result = queries.bpe_round_trip(spark, sample_dir)
    assert "decoded(token_ids(" not in get_executed_plan(
        result
    ), "each text should be encoded once"
    assert_rows(result, expected_round_trips)
