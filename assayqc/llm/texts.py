"""Texts to arrays: run a function over Arrow batches of a text column, next to the row's key.

Every operator of this package reads two columns of its table, the key and the text, so extra columns and
clashing names never matter. Texts arrive as UTF-8 bytes; a missing text is None.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# ASCII letters and digits (lower-cased) and every byte above 127 are parts of words; other ASCII separates them.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

# Rows converted at a time, which bounds what a task holds besides its Arrow batch.
BATCH_ROWS = 1000

_CHUNK = re.compile(r"(?= \S)")
_WIDE_BLANK = re.compile(r" (?:\s|$)")


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words (A-Z only) of letters, digits and non-ASCII characters; a missing text has none."""
    return text.translate(_WORD_BYTES).split() if text else []


def blanks_apart(text: str) -> bool:
    """Whether a visible character follows every blank."""
    return not _WIDE_BLANK.search(text)


def chunks(text: str) -> list[str]:
    """Split a text before each blank that a visible character follows; joined, the chunks are the text.

    Byte-level tokenizers never merge across these places, so chunks can be encoded one by one, and repeated
    ones looked up.
    """
    if not blanks_apart(text):
        return [c for c in _CHUNK.split(text) if c]
    first, *rest = text.split(" ")
    return [first, *[" " + c for c in rest]] if first else [" " + c for c in rest]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most BATCH_ROWS at a time."""
    return (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS))


def map_texts(rows: DataFrame, key: str, text: str, schema: str,
              columns: Callable[[], Callable[[list[bytes | None]], list]]) -> DataFrame:
    """Key and derived columns of each row.

    ``columns()`` is called once per task and returns the function that turns a list of texts into one list or
    array per column of ``schema``.
    """
    source = rows.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    out = StructType([StructField(key, source.schema["key"].dataType), *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = columns()
        for batch in small_batches(batches):
            if batch.num_rows:
                made = convert(batch.column(1).cast(pa.large_binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(arrow.field(0).type),
                     *[pa.array(c, type=f.type) for c, f in zip(made, list(arrow)[1:], strict=True)]], schema=arrow)

    return source.mapInArrow(run, out)
