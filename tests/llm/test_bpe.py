import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import bpe, queries
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    read_table_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def encode_texts(texts, vocabulary):
    return bpe._encode_block(pa.array(texts, pa.binary()), vocabulary).to_pylist()


def test_sample_corpus_encoding_matches_tiktoken(spark, medium_dir, expected_ids):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        ids = expected_ids(text)
        parts = ",".join(map(str, ids)), text
        digests = (hashlib.sha256(part.encode()).hexdigest() for part in parts)
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, medium_dir)) == sorted(
        expected
    )


def test_edge_case_rows_round_trip_in_small_blocks(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  they'll\n\n x",
        "a" * 9001,
        " " * 999,
        "=-" * 700,
    ] * 2
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids decoded"
    )
    result = bpe.decode(bpe.encode(docs, vocabulary, block_bytes=100), vocabulary)
    assert result.columns == docs.columns
    rows = result.collect()
    assert [row.text for row in rows] == texts
    assert bpe.round_trip(docs, vocabulary, block_bytes=100).collect() == rows
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), max_size=8))
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    assert encode_texts(texts, vocabulary) == [expected_ids(text) for text in texts]


def test_unicode_whitespace_splitting_matches_tiktoken(vocabulary, expected_ids):
    rng = random.Random(0)
    alphabet = [
        chr(code_point) for code_point in range(0x3100) if chr(code_point).isspace()
    ]
    alphabet += [" "] * 30 + ["a", "é", "1", "'s", ".", "€", "«", "\u200b"] * 3
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]
    assert encode_texts(texts, vocabulary) == list(map(expected_ids, texts))


def test_custom_pattern_can_match_across_spaces():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256}
    assert encode_texts(["a b\na"], bpe.Vocabulary(ranks, r".+|\n")) == [
        [256, 98, 10, 97]
    ]


@pytest.mark.parametrize("seed", range(30))
def test_merges_with_shuffled_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    rng.shuffle(tokens)
    all_tokens = [bytes([byte]) for byte in range(256)] + tokens
    shuffled_vocab = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(all_tokens)}
    )
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(200)]
    assert encode_texts(texts, shuffled_vocab) == list(
        map(make_tiktoken_encoder(shuffled_vocab), texts)
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [None], [1, -1], [10**6], [], [vocabulary.ranks[b"\xc3"]]]
    encoded = make_dataframe(
        spark, [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(encoded, vocabulary).collect()]
    assert decoded == [None, None, None, None, b"", b"\xc3"]


def test_round_trip_encodes_each_text_once(spark, small_dir):
    assert (
        get_physical_plan(queries.token_round_trip(spark, small_dir)).count(
            "encode_batch("
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.encode_and_verify(documents(spark, [])).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
