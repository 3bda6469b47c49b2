"""Find secrets in texts: known patterns, and strings that a tokenizer can't compress.

A tokenizer's vocabulary holds what is common in text, so words and names take few tokens and
random strings many. A string with few characters per token is reported, unless it is a digest
of a known length or an identifier built from words and numbers. Words are told by their tokens too.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from caregraph.llm.text_tables import map_texts

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "opaque")

#: Strings that may be secrets; shorter ones are too common to judge.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests.
DIGEST_LENGTHS = frozenset([32, 40, 56, 64, 96, 128])
_DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PART = "(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+)"
#: Words and numbers between runs of signs. No run is tried in two ways, so the time follows the length.
_IDENTIFIER = re.compile(f"(?:[+/_=-]{{2,}}+)?{_PART}(?:[+/_=-]++{_PART})*+[+/_=-]*+|[+/_=-]++")

#: How the vocabulary's tokenizer splits text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Span(NamedTuple):
    """A secret's place in characters, its end not included."""

    start: int
    end: int
    kind: str


@cache
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer from the content of a ``.tiktoken`` vocabulary file."""
    table = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in ranks.splitlines() if x)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def known_spans(text: str) -> list[Span]:
    """Assignments of 8 characters or more to a secret's name, access keys, and long hexadecimal strings."""
    low = text.lower()
    found = []
    if any(w in low for w in ("passw", "secret", "token", "api")):
        found += [Span(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [Span(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    return found + [Span(*m.span(), "hex") for m in HEX.finditer(text)]


def is_identifier(text: str, ranks: bytes, chars_per_token: float = 2.2) -> bool:
    """Whether a string is made of words and numbers, most of its letters being in words.

    A word is one token, or has at least ``chars_per_token`` characters a token.
    """
    if not _IDENTIFIER.fullmatch(text):
        return False
    parts = [(len(x), len(tokenizer(ranks).encode_ordinary(x))) for x in _LETTERS.findall(text)]
    return 2 * sum(n for n, tokens in parts if tokens == 1 or n >= chars_per_token * tokens) > sum(n for n, _ in parts)


def opaque_spans(text: str, ranks: bytes, chars_per_token: float = 2.2) -> list[Span]:
    """Strings with letters that take over one token per ``chars_per_token`` characters."""
    out = []
    for m in STRING.finditer(text):
        x = m[0]
        if not re.search("[A-Za-z]", x) or len(x) in DIGEST_LENGTHS and _DIGEST.fullmatch(x) or _UUID.fullmatch(x):
            continue
        if len(x) < chars_per_token * len(tokenizer(ranks).encode_ordinary(x)) and not is_identifier(x, ranks, chars_per_token):
            out.append(Span(*m.span(), "opaque"))
    return out


def secret_spans(text: str, ranks: bytes, chars_per_token: float = 2.2) -> list[Span]:
    """All spans by start and kind; an opaque string that touches a known span is not listed again."""
    found = known_spans(text)
    more = [x for x in opaque_spans(text, ranks, chars_per_token) if not any(x.start < k.end and k.start < x.end for k in found)]
    return sorted([*found, *more], key=lambda s: (s.start, KINDS.index(s.kind)))


def listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def read_ranks(vocabulary: str | None = None) -> bytes:
    """The content of a vocabulary file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def find_secrets(docs: DataFrame, vocabulary: str | None = None, chars_per_token: float = 2.2) -> DataFrame:
    """``doc_id`` and ``spans`` (structs of start, end and kind) per row of ``docs (doc_id, text)``.

    The vocabulary file is read where this is called, and travels to the executors (about 1 MB).
    A null text has no spans.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}))

    def found(texts: list[bytes]) -> dict:
        return {"spans": pa.array([[s._asdict() for s in secret_spans(t.decode(), ranks.value, chars_per_token)] for t in texts], kind)}

    return map_texts(docs, found, "spans array<struct<start: long, end: long, kind: string>>")
