"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
import string
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from fxspark.llm import bpe
from fxspark.llm.pretokens import SPLIT_PATTERN, make_word_splitter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_executed_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, texts, ranks, **options):
    token_ids = col("ids")
    encoded_df = bpe.encode(make_documents(spark, texts), ranks, **options).withColumns(
        {
            "decoded": bpe.decode_tokens(token_ids, ranks),
            "packed": bpe.pack_token_ids(token_ids, ranks),
        }
    )
    assert "- Exchange " not in get_executed_plan(encoded_df)
    assert get_executed_plan(encoded_df).count("- ArrowEvalPython ") == 1
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    for row, text in zip(collect_sorted_by_id(encoded_df), texts, strict=True):
        assert row["ids"] == reference_encode(text or "")
        assert row["decoded"] == (text or "").encode()
        assert row["packed"] == struct.pack(f"<{len(row['ids'])}I", *row["ids"])


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    chars = [chr(code_point) for code_point in range(0x3000)] + list(
        "😀𝔘語\ufeff\u3000"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "I'm sure they'll've   gone\n\n  <|endoftext|> 12,345.67  ",
        *(
            generate_text(n, 300, language)
            for n, language in enumerate(["north", "south", "east"])
        ),
        *(
            unit * n
            for unit in ("a", " ", "=-", "é")
            for n in (2, 3, 7, 64, 128, 129, 5001)
        ),
        *(
            "".join(rng.choices(string.ascii_letters, k=size))
            for size in (127, 128, 129, 20_000)
        ),
        *("".join(rng.choices(chars, k=200)) for _ in range(40)),
        "".join(
            f"a{separator}{separator}b"
            for separator in "\x1c\x1f\x85\xa0\u180e\u200b\u2028"
        ),
    ]
    assert_round_trip(spark, texts, ranks)


@pytest.mark.parametrize("head_size", [0, 500])
def test_encoding_is_independent_of_head_size(spark, ranks, head_size):
    texts = [generate_text(n, 60_000) + "z" * 200 for n in range(12)]
    assert_round_trip(spark, [*EDGE_CASE_TEXTS, *texts], ranks, head_size=head_size)


def test_word_splitter_matches_split_pattern():
    rng = random.Random(1)
    fragments = [*"'''   \n\t\xa0\x00stmdrvleé1½.😀", "re", "ve", "ll"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(50_000)
    ]
    words, text_indices = make_word_splitter()(pa.array(texts).cast(pa.binary()))
    find_words = regex.compile(SPLIT_PATTERN).findall
    expected = [(i, word) for i, text in enumerate(texts) for word in find_words(text)]
    assert (
        list(zip(text_indices.tolist(), words.cast(pa.string()).to_pylist()))
        == expected
    )


def test_handles_out_of_order_merge_ranks_and_whole_word_tokens(spark):
    merges = [b"aba", b"ab", b"xyz", b"q" * 200]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *merges])
    }
    assert_round_trip(spark, ["abab", "ab" * 100, "xyz", "xyzxyz", "q" * 200], ranks)


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(make_documents(spark, ["a"]), {b"a": 0})
