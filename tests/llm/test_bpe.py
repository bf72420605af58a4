import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lendwatch.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
    unpack_token_ids,
)
from lendwatch.llm.queries import document_tokens
from lendwatch.llm.rank_queue import RankQueue
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows, read_rows


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token) for token in encoding.encode_ordinary(text or "")
    )


@pytest.fixture(scope="module")
def expected(tokenizer):
    return make_reference_encoder(tokenizer.ranks)


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 5))))
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(300_000)
    for rank, position in entries:
        queue.push(rank, np.array([position]))
    assert [
        (rank, position) for rank, bucket in queue.drain() for position in bucket
    ] == sorted(entries)
    assert not list(queue.drain())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab'sT 09\n\t\x1c\x85\xa0\u2003é字😀²!<|>", max_size=60), max_size=4
    )
)
def test_short_texts_match_tiktoken_and_round_trip(tokenizer, expected, texts):
    ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == list(map(expected, texts))
    assert tokenizer.decode(ids).to_pylist() == list(map(str.encode, texts))


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_unicode_character_classes_match_tiktoken(tokenizer, expected, plane):
    characters = [
        chr(codepoint)
        for codepoint in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [f"a{character}'s 1{character}'t {character}." for character in characters]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert not [
        text for text, ids in zip(texts, encoded, strict=True) if ids != expected(text)
    ]


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "thein", "=-", "0123456789", " ", "é字"]
)
def test_long_piece_encoding_matches_tiktoken(tokenizer, expected, alphabet):
    piece = "".join(random.Random(1).choices(alphabet, k=20_001))
    assert tokenizer.encode(pa.array([piece])).to_pylist() == [expected(piece)]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("aabb ", max_size=60),
)
def test_handles_merges_that_create_lower_rank_pairs(tokens, text):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*byte_tokens, *map(str.encode, tokens)])
    }
    assert Tokenizer(ranks).encode(pa.array([text])).to_pylist() == [
        make_reference_encoder(ranks)(text)
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_document_tokens_matches_tiktoken(spark, sample_dir, expected):
    def build_expected_row(doc):
        ids = expected(doc["text"])
        text = (doc["text"] or "").encode()
        return (
            doc["doc_id"],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )

    docs = read_rows(sample_dir, "documents")
    assert sorted(document_tokens(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    decoded_df = decode_documents(
        encode_documents(make_documents(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    texts = decoded_df.select("doc_id", col("decoded").cast("string")).collect()
    assert sorted_rows(texts) == sorted_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_unpacks_token_ids_and_decodes_invalid_ids_to_null(spark, tokenizer):
    rows = [
        (1, struct.pack("<2I", 15496, 995)),
        (2, struct.pack("<I", 999_999)),
        (3, b"\x01"),
        (4, None),
    ]
    encoded_df = create_local_dataframe(spark, rows, "doc_id bigint, token_ids binary")
    assert encoded_df.select(unpack_token_ids(col("token_ids"))).first()[0] == [
        15496,
        995,
    ]
    assert dict(decode_documents(encoded_df, tokenizer).collect()) == {
        1: b"Hello world",
        2: None,
        3: None,
        4: b"",
    }


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        encode_documents(
            make_documents(spark, []), tokenizer, round_trip=True
        ).collect()
        == []
    )
