"""Shared pieces of the text operators: byte-level word splitting, Arrow mapping, saved tables.

Text travels to Python as UTF-8 bytes, never decoded unless an operator needs characters. Every
rule here acts on ASCII bytes only, so multi-byte characters pass through whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caregraph.sources.storage import run_dir

_UPPER = bytes(range(65, 91))

#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())

#: Lower-cases A-Z, keeps 0-9, a-z and bytes from 0x80 up, and turns all others into spaces.
WORD_BYTES = bytes(c + 32 if c in _UPPER else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    Later steps then start from the files: a lost executor costs a reread, not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _texts(batch: pa.RecordBatch, text_col: str) -> list[bytes]:
    column = batch.column(batch.schema.get_field_index(text_col))
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_texts(df: DataFrame, fn: Callable[[list[bytes]], dict], schema: str, keep: Sequence[str] = ("doc_id",),
              text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row, with columns that ``fn`` computes from the text.

    ``fn`` takes the texts of a batch as bytes (null as empty) and returns Arrow arrays by the
    names in ``schema``. Other columns of ``df`` are not read.
    """
    df = df.select(*dict.fromkeys([*keep, text_col]))
    added = StructType.fromDDL(schema)
    names = [f.name for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = fn(_texts(batch, text_col))
            kept = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, *(made[n] for n in names)], names=[*keep, *names])

    return df.mapInArrow(run, StructType([df.schema[c] for c in keep] + added.fields))


def filter_texts(df: DataFrame, fn: Callable[[list[bytes]], pa.Array], text_col: str = "text") -> DataFrame:
    """The rows of ``df``, in all their columns, for whose text ``fn`` returns true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(fn(_texts(batch, text_col)))

    return df.mapInArrow(run, df.schema)


def text_key(text_col: str = "text") -> F.Column:
    """Tells apart rows that repeat an id with another text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def hashed_sample(df: DataFrame, by: str, most: int, count: int) -> DataFrame:
    """At most ``most`` of the ``count`` rows of ``df``: those whose hash of ``by`` is smallest.

    Rows with a hash well beyond the last one needed are dropped before the sort, so that tasks don't
    each send as many rows as are wanted in all.
    """
    place = F.xxhash64(by)
    reach = min(1.0, (2 * most + 1000) / max(count, 1))
    return df.filter(place <= F.lit(int(-2**63 + reach * (2**64 - 2048)))).orderBy(place, *df.columns).limit(most)
