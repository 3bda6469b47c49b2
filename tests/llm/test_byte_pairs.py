"""Byte-level BPE against the tiktoken library, and exact round trips."""

import os
import random

import pytest

from caregraph.llm import byte_pairs
from caregraph.llm.secrets import read_ranks, tokenizer


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_plain_merging(ranks):
    rng, coder = random.Random(5), byte_pairs.BytePairs(ranks)
    kinds = ["abcdefghijklmnopqrstuvwxyz", "ing er th", "   \n\t", "aab", "éèüß", "0123", "日本語", "🙂👍", "'st re", "=-_/", "\x1c\x85\xa0"]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    texts += ["a" * 5000, " " * 5000, "abcabd" * 900, "<|endoftext|>", ""]
    assert coder.encode(texts).to_pylist() == [tokenizer(ranks).encode_ordinary(t) for t in texts]


def test_full_table_of_pieces_starts_anew(ranks):
    coder = byte_pairs.BytePairs(ranks)
    coder.pieces.most = 3
    texts = ["zqxj wvzk qqjx zzkw", "zqxj " + "k" * 100]
    assert coder.encode(texts).to_pylist() == [tokenizer(ranks).encode_ordinary(t) for t in texts]
    assert len(coder.pieces) <= 3 and not any(len(p) > 64 for p in coder.pieces)


def test_tables_come_back_whole(documents, no_documents, odd_texts):
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents))
    assert sorted(r.decoded.decode() for r in coded.collect()) == sorted(t or "" for t in odd_texts)
    assert coded.filter("size(ids) = 0").count() == sum(not t for t in odd_texts)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(no_documents)).count() == 0


def test_rows_without_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [0])], "n int, ids array<int>")
    assert [len(r.decoded) for r in byte_pairs.decode_ids(rows).orderBy("n").collect()] == [0, 0, 1]
