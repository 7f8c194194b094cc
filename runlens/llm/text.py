"""Hashing of words, shingles and byte ranges of one text at a time, vectorised with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# White space that separates words: the space and the code points 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SHINGLE_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextHasher:
    """64-bit hashes of any ranges of a text, from one running sum over its bytes.

    The sum adds ``value[byte] * BASE**position`` modulo 2**64; a difference of two sums, divided
    by ``BASE**start``, depends only on the bytes of the range.
    """

    def __init__(self) -> None:
        self.values = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
        self.is_space = np.zeros(256, dtype=bool)
        self.is_space[[ord(c) for c in SPACES]] = True
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        powers = np.full(size, BASE, dtype=np.uint64)
        inverses = np.full(size, pow(BASE, -1, 2**64), dtype=np.uint64)
        powers[0] = inverses[0] = 1
        self.powers, self.inverses = np.cumprod(powers), np.cumprod(inverses)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.powers):
            self._grow(2 * len(data))
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def word_bounds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(np.diff(self.is_space[data], prepend=True, append=True))
        return edges[::2], edges[1::2]

    def words(self, text: bytes) -> np.ndarray:
        """One hash for each word of the text, in order."""
        data = np.frombuffer(text, dtype=np.uint8)
        starts, ends = self.word_bounds(data)
        return self.ranges(self.sums(data), starts, ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * SHINGLE_FACTOR + words[i : len(words) - size + 1 + i]
    return mix(total + np.uint64(size))


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the BIGINT with the same bits."""
    return x.astype(np.uint64, copy=False).view(np.int64)


def map_batches(df: DataFrame, start: Callable[[], Callable[[dict[str, list]], dict]], schema: str) -> DataFrame:
    """Map each Arrow batch, given as lists by column name, to new columns inside Python tasks.

    ``start`` runs once per task and returns the function for its batches, so that automata,
    models and caches are set up once.
    """
    arrow = _arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            if batch.num_rows:
                made = apply({name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)})
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def grouped(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[list]]]:
    """Groups of rows that follow each other with equal first ``keys`` columns: (key, other columns).

    For partitions sorted by those columns; only one group is held at a time.
    """
    last, held = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:keys] != last:
                if held:
                    yield last, [list(c) for c in zip(*held)]
                last, held = row[:keys], []
            held.append(row[keys:])
    if held:
        yield last, [list(c) for c in zip(*held)]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
