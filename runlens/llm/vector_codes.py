"""Vector compression: each part of a vector becomes the index of its nearest codebook entry.

Distances are looked up, not computed for each vector. Components are whole numbers, so a block of
vectors holds few distinct values in each dimension. Their squared differences to all entries are
tabulated once; the distance of a part is then a sum of table rows picked by the vector's value codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import materialize
from runlens.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
STEPS = 256  # whole-number steps between 0 and 1
BLOCK_VALUES = 1 << 19
# Sums are added up in two halves of so many bits, which a DECIMAL holds for any number of rows.
LOW_BITS = 100
CODES = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("code", pa.binary()), ("error", pa.int64())])

Codebooks = list[np.ndarray]


def whole_numbers(values: np.ndarray, width: int) -> np.ndarray:
    """floor(STEPS * x), in a type in which sums of ``width`` squared differences are exact."""
    scaled = np.floor(values.astype(np.float64) * STEPS)
    if not scaled.size or np.abs(scaled).max() < 2.0**30 / max(1, width) ** 0.5:
        return scaled.astype(np.int64)
    return np.array([int(v) for v in scaled.ravel()], dtype=object).reshape(scaled.shape)


def cut(width: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal in length when ``parts`` divides ``width``."""
    return [slice(i * width // parts, (i + 1) * width // parts) for i in range(parts)]


def nearest(vectors: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry (the first of equals) and its squared distance."""
    codes = np.zeros((len(vectors), len(books)), dtype=np.int64)
    errors = np.zeros((len(vectors), len(books)), dtype=vectors.dtype)
    for i, (part, book) in enumerate(zip(cut(vectors.shape[1], len(books)), books)):
        distance = np.zeros((len(vectors), len(book)), dtype=np.int64)
        for column, entries in zip(vectors[:, part].T, book.T):
            values, held = np.unique(column, return_inverse=True)
            distance = distance + ((values[:, None] - entries) ** 2)[held]
        codes[:, i] = distance.argmin(axis=1)
        least = distance[np.arange(len(vectors)), codes[:, i]]
        errors = errors.astype(least.dtype) if least.dtype == object else errors
        errors[:, i] = least
    return codes, errors


def blocks(column: pa.Array, width: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and whole numbers of the vectors of the given width, some at a time."""
    fits = np.flatnonzero(column.value_lengths().to_numpy(zero_copy_only=False) == width)
    step = max(1, BLOCK_VALUES // max(1, width))
    for at in range(0, len(fits), step):
        places = fits[at : at + step]
        values = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
        yield places, whole_numbers(values.reshape(len(places), width), width // parts + 1)


def is_kept(vector: str | Column) -> Column:
    """True where the vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of ``parts`` times ``entries`` entries, fitted to all vectors.

    They start as the vectors with the smallest vec_id. In each round tasks add up the parts nearest
    to each entry, and only these sums, whose number the parameters fix, reach the driver.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    width = len(first[0]["vector"]) if first else 0
    alike = [r["vector"] for r in first if len(r["vector"]) == width]
    start = whole_numbers(np.array(alike, dtype=np.float32).reshape(len(alike), width), width // parts + 1)
    books = [start[:, part] for part in cut(width, parts)]
    for _ in range(rounds if first else 0):
        books = [book.astype(object) for book in books]
        for row in _sums(vectors, [_narrow(book) for book in books], width).collect():
            total = (int(row["high"]) << LOW_BITS) + int(row["low"])
            books[row["part"]][row["entry"], row["place"]] = total // row["parts"]
    return [_narrow(book) for book in books]


def _narrow(book: np.ndarray) -> np.ndarray:
    small = not book.size or max(map(abs, book.ravel().tolist())) < 2**30 / book.shape[1] ** 0.5
    return book.astype(np.int64) if small else book


def _sums(vectors: DataFrame, books: Codebooks, width: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], list] = {}
        for batch in batches:
            for _, values in blocks(batch.column(0), width, len(books)):
                codes, _ = nearest(values, books)
                for i, part in enumerate(cut(width, len(books))):
                    order = np.argsort(codes[:, i], kind="stable")
                    entries, starts = np.unique(codes[order, i], return_index=True)
                    counts = np.diff(starts, append=len(order))
                    sums = np.add.reduceat(values[order, part], starts, axis=0)
                    for entry, count, added in zip(entries.tolist(), counts.tolist(), sums.tolist()):
                        held = totals.setdefault((i, entry), [0, [0] * len(added)])
                        held[0] += count
                        held[1] = [a + b for a, b in zip(held[1], added)]
        rows = [(i, entry, place, count, str(total >> LOW_BITS), str(total & (1 << LOW_BITS) - 1))
                for (i, entry), (count, sums) in totals.items() for place, total in enumerate(sums)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "entry", "place", "parts", "high", "low"])

    made = vectors.select("vector").mapInArrow(run, "part long, entry long, place long, parts long, high string, low string")
    return made.groupBy("part", "entry", "place").agg(
        F.sum("parts").alias("parts"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id, label, code (one byte per part) and error (summed squared distances) of every vector."""
    width = sum(book.shape[1] for book in books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [None] * batch.num_rows, [None] * batch.num_rows
            for places, values in blocks(batch.column(2), width, len(books)):
                found, distances = nearest(values, books)
                for place, code, error in zip(places.tolist(), found.astype(np.uint8), distances.sum(axis=1).tolist()):
                    codes[place], errors[place] = code.tobytes(), error if error < 2**63 else None
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(errors, pa.int64())], schema=CODES)

    return vectors.select("vec_id", "label", "vector").mapInArrow(run, "vec_id long, label long, code binary, error long")


def book_digest(books: Codebooks) -> str:
    """SHA-256 of all components of all entries, in order."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Compress ``embedding`` (single precision) to one byte per part; up to 256 entries a part.

    One row per vector: vec_id; code; error; label_error, the error of all vectors with the same label
    (those without one together); codebooks_sha256. Rows whose vector is NULL or holds NULL, NaN or
    infinite components are left out. All vectors should be as long as the first one; others get a
    NULL code and error. An error over the range of BIGINT is NULL, and so is any sum with it. Rows
    that repeat a vec_id count one by one; those without a vec_id come last. No rows give no rows.
    Columns other than vec_id, embedding and label are ignored.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                                F.col("embedding").cast("array<float>").alias("vector")).where(is_kept("vector"))
    books = fit_codebooks(vectors, parts, entries, rounds)
    coded = materialize(encode(vectors, books), embeddings.sparkSession, "vector_codes", "codes")
    total = F.when(F.every(F.col("error").isNotNull()), F.try_sum("error"))
    labels = materialize(coded.groupBy(F.col("label").alias("_label")).agg(total.alias("label_error")),
                         embeddings.sparkSession, "vector_codes", "labels")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(book_digest(books)).alias("codebooks_sha256")))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    coded = compress_vectors(read_table(spark, root, "embeddings"))
    return coded.withColumn("code", F.lower(F.hex("code")))
