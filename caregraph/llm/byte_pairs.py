"""Byte-level BPE tokens of texts, and texts from their tokens.

BPE merges neighbouring parts, the lowest rank first. Its result is the one row of tokens in which
every two neighbours are compatible: merging their joined bytes gives just these two again. So
instead of merging, the encoder walks forward by the longest token at each place and steps back to
a shorter one where neighbours are not compatible. The tokens of a text's beginning are unique, so
a place that leads nowhere is never entered twice, and the time grows in proportion to the text.

Bytes are written as the Latin-1 characters of the same numbers, as the token search takes text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cache, lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from caregraph.llm.secrets import SPLIT, read_ranks
from caregraph.llm.text_tables import map_texts

_PIECE = regex.compile(SPLIT)


class _Remembered(dict):
    """Tokens of pieces seen before, but for long ones. A full table starts anew, and takes from the last one what is asked again."""

    def __init__(self, encode, most: int = 1 << 18, longest: int = 64):
        super().__init__()
        self.encode, self.most, self.longest, self.last = encode, most, longest, {}

    def __missing__(self, piece: str) -> bytes:
        tokens = self.last.get(piece) or self.encode(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.most:
                self.last = dict(self)
                self.clear()
            self[piece] = tokens
        return tokens


class BytePairs:
    """An encoder for the ranks of a ``.tiktoken`` vocabulary, which must hold all single bytes."""

    def __init__(self, ranks: bytes):
        lines = (x.split() for x in ranks.splitlines() if x)
        self.rank = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}
        self.search = ahocorasick.Automaton()
        for token in self.rank:
            self.search.add_word(token, (1 - len(token), token))
        self.search.make_automaton()
        #: Per token the longest other token that it starts with.
        self.shorter = {t: next(t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.rank) for t in self.rank if len(t) > 1}
        self.code = {t: r.to_bytes(4, "little") for t, r in self.rank.items()}
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.pieces = _Remembered(self.encode_piece)

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined bytes gives ``left`` and ``right``; with an empty ``left``, just ``right``."""
        parts, none = list(left + right), float("inf")
        ranks = [self.rank.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)] + [none]
        while (low := min(ranks)) < none:
            i = ranks.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i + 1 < len(parts):
                ranks[i] = self.rank.get(parts[i] + parts[i + 1], none)
            if i:
                ranks[i - 1] = self.rank.get(parts[i - 1] + parts[i], none)
        return parts == [x for x in (left, right) if x]

    def encode_piece(self, piece: str) -> bytes:
        """Token ids, in four bytes each, of a text that is not split further."""
        text = piece.encode().decode("latin-1")
        if text in self.code:
            return self.code[text]
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, (back, token) in self.search.iter(text):  # ends rise, so the longest token of a start comes last
            longest[end + back] = token
        found, at, token, dead = [""], 0, longest[0], bytearray(len(text) + 1)
        while at < len(text):
            while token and (dead[at + len(token)] or not self.compatible(found[-1], token)):
                token = self.shorter.get(token)
            if token:
                found.append(token)
                at += len(token)
                token = longest[at]
            else:
                dead[at] = 1
                token = found.pop()
                at -= len(token)
                token = self.shorter.get(token)
        return b"".join([self.code[t] for t in found[1:]])

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Token ids of every text."""
        ids, ends = bytearray(), [0]
        for text in texts:
            ids += b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)]))


@cache
def encoder(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


@cache
def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of every token, at the place of its id."""
    known = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in ranks.splitlines() if x)}
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.binary())


def _ranks(docs: DataFrame, vocabulary: str | None):
    """The vocabulary file's content (about 1 MB) for all tasks; it is read where the operator is called."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return docs.sparkSession.sparkContext.broadcast(read_ranks(path))


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of every text of ``docs (doc_id, text)``.

    ``vocabulary`` is a ``.tiktoken`` file; by default ``byte_bpe_multi_50k.tiktoken`` in the folder
    TOKENIZER_DIR. Strings of special tokens are ordinary text. A null or empty text has no tokens.
    Rows that repeat are encoded each; other columns are not read.
    """
    ranks = _ranks(docs, vocabulary)

    def encoded(texts: list[bytes]) -> dict:
        return {"ids": encoder(ranks.value).encode(t.decode("utf-8", "replace") for t in texts)}

    return map_texts(docs, encoded, "ids array<int>")


def decode_ids(rows: DataFrame, vocabulary: str | None = None, ids_col: str = "ids") -> DataFrame:
    """The rows with ``decoded``, the bytes of their tokens. No tokens, or null, give no bytes.

    An id that the vocabulary lacks ends the job with an error. A column named ``decoded`` is replaced.
    """
    ranks = _ranks(rows, vocabulary)
    rows = rows.drop("decoded")
    schema = StructType([*rows.schema.fields, StructField("decoded", BinaryType())])
    place = rows.columns.index(ids_col)

    def run(batches):
        for batch in batches:
            lists = batch.column(place)
            tokens = pa.ListArray.from_arrays(lists.offsets, token_bytes(ranks.value).take(lists.values))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(tokens, b"")], names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, schema)
