"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slices(texts: Sequence[str | None], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges ``(start, end)`` over ``texts`` that hold about ``max_chars`` characters each.

    Work that builds word lists goes range by range, so its memory depends on
    the longest text and not on how many rows Arrow put into a batch.
    """
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= max_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def record_batches(columns: dict[str, tuple[Sequence, pa.DataType]], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Equally long columns as Arrow batches of at most ``rows`` rows (one empty batch when there are none)."""
    size = len(next(iter(columns.values()))[0])
    for at in range(0, max(size, 1), rows):
        yield pa.RecordBatch.from_arrays([pa.array(v[at:at + rows], t) for v, t in columns.values()], list(columns))


def text_key(text: str = "text") -> Column:
    """A 128-bit key of a text's bytes; NULL counts as the empty text."""
    value = F.coalesce(F.col(text), F.lit(""))
    return F.substring(F.sha2(value, 256), 1, 32)


def row_key(*columns: str) -> Column:
    """A null-safe join key of several columns, for joining a table's rows back to themselves."""
    return F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(f"k{i}") for i, c in enumerate(columns)])


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted
