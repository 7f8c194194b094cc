"""MinHash near-duplicates: min-max signatures propose groups, full shingle sets confirm their links."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.components import connected_components
from runlens.llm.text import ASCII_LOWER, TextHasher, grouped, map_batches, shingles, signed, utf8
from runlens.session import materialize
from runlens.sources.tables import read_table

# Signature values in a band: both ends of the order under each of ROWS / 2 permutations.
ROWS = 6
# The chance that a pair right at the threshold shares no band.
MISS = 1e-6
# Documents of a candidate group that are compared with each other at once.
BLOCK = 500


class MinMaxSigner:
    """Signatures of the smallest and the largest shingle under each permutation.

    Both ends agree between two sets with a chance of their similarity, so each permutation gives
    two values for one pass over the shingles.
    """

    def __init__(self, percent: int) -> None:
        self.bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))
        draw = np.random.default_rng(11)
        count = self.bands * ROWS // 2
        self.flip = draw.integers(0, 2**32, (count, 1), dtype=np.uint32)
        self.factor = draw.integers(0, 2**32, (count, 1), dtype=np.uint32) | np.uint32(1)
        self.join = draw.integers(0, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)

    def sign(self, shingle_set: np.ndarray) -> np.ndarray:
        """One key for each band; sets with equal keys are candidates."""
        low, values = None, (shingle_set >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(values), 4096):
            order = (values[at : at + 4096] ^ self.flip) * self.factor
            order ^= order >> np.uint32(15)
            ends = order.min(axis=1), order.max(axis=1)
            low, high = ends if low is None else (np.minimum(low, ends[0]), np.maximum(high, ends[1]))
        rows = np.stack([low, high], axis=1).reshape(self.bands, ROWS).astype(np.uint64)
        keys = (rows * self.join).sum(axis=1, dtype=np.uint64)
        return (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) + np.arange(self.bands, dtype=np.uint64)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets share, through products of membership matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        member = np.zeros((len(sets), width), dtype=np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        total += member @ member.T
    return total


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that it is connected to by similar sets."""
    both = shared_counts(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    similar = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(similar, True)
    root = np.arange(len(sets))
    while True:
        reached = np.where(similar, root, len(sets)).min(axis=1)
        reached = reached[reached]
        if (reached == root).all():
            return root
        root = reached


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each document: n_shingles, component_id and kept.

    Texts are compared in lower case (A-Z) by their sets of ``size``-word shingles. Documents are
    linked when they share at least ``percent`` of all their shingles; a component is what links
    connect, named by its smallest doc_id, which is the one document kept.

    Equal sets are one vertex. Sets that share a band of their signatures form candidate groups,
    and inside those every link is decided on the full sets, by blocks when a group is large; only
    links to the first document reached leave a block, never all pairs.

    A text shorter than a shingle is one shingle; NULL and blank texts have none and are linked
    with nothing. Rows that repeat a doc_id share its component. A NULL doc_id never names a
    component that holds other ids; alone it is kept, with a NULL component.
    """
    spark = docs.sparkSession

    def sign():
        hasher, signer = TextHasher(), MinMaxSigner(percent)

        def one(text: bytes) -> tuple:
            found = np.unique(shingles(hasher.words(text.translate(ASCII_LOWER)), size))
            if not len(found):
                return 0, None, None
            return len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signed(signer.sign(found))

        return lambda c: dict(zip(("doc_id", "n_shingles", "same", "bands"), [c["doc_id"], *zip(*map(one, c["bytes"]))]))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("bytes"))
    signatures = materialize(map_batches(texts, sign, "doc_id long, n_shingles long, same binary, bands array<long>"),
                             spark, "near_duplicates", "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("vertex"), F.col("bands").alias("bands")))
    classes = materialize(signatures.filter("same IS NOT NULL").groupBy("same").agg(first.alias("f")).select("same", "f.vertex", "f.bands"),
                          spark, "near_duplicates", "classes")

    bands = classes.filter("vertex IS NOT NULL").select("vertex", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.min("vertex").alias("first"), F.max("vertex").alias("last")).filter("first <> last")
    candidates = connected_components(bands.join(crowded, "band").select("vertex", "first"), "near_duplicates")
    links = confirm_links(texts, candidates, size, percent)
    linked = connected_components(links, "near_duplicates")

    named = (classes.drop("bands").join(linked, "vertex", "left")
             .select("same", F.coalesce("component", "vertex").alias("component_id")))
    return (signatures.join(named, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def confirm_links(texts: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what similar texts connect, inside each group of ``candidates``.

    A group is dealt into shares, and its first document joins each of them. Members that a share
    connects with the first document are connected with each other, so their pairs need no look.
    Only the others are then compared with the whole group. A group of near copies of any size
    thus costs as much as its members, not as its pairs.

    The candidates are stored first, so that Spark knows their size when it plans how to find their
    texts, which are cut out of the table once.
    """
    spark = texts.sparkSession
    candidates = materialize(candidates, spark, "near_duplicates", "candidates")
    blocks = candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sized = materialize(candidates.join(blocks, "component"), spark, "near_duplicates", "sized")
    members = materialize(texts.join(candidates.select("vertex"), F.col("doc_id") == F.col("vertex")).select("vertex", "bytes")
                          .dropDuplicates(["vertex"]), spark, "near_duplicates", "members")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    shares = F.when(F.col("vertex") == F.col("component"), every).otherwise(F.array(_block("blocks")))
    near = materialize(_linked(members, sized.select("vertex", "component", F.explode(shares).alias("i"), F.lit(0).alias("j")), size, percent),
                       spark, "near_duplicates", "near")

    reached = near.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    apart = (sized.filter("blocks > 1 AND vertex <> component").join(reached, ["vertex", "component"], "left_anti"))
    counts = apart.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("rows"))
    apart = materialize(apart.join(counts, "component"), spark, "near_duplicates", "apart")
    if apart.isEmpty():
        return near
    whole = sized.join(apart.select("component", "rows").distinct(), "component")
    cells = (apart.select("vertex", "component", _block("rows").alias("i"), F.explode(every).alias("j"))
             .union(whole.select("vertex", "component", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"), _block("blocks").alias("j"))))
    return near.union(_linked(members, cells.distinct(), size, percent))


def _block(count: str) -> Column:
    return F.pmod(F.xxhash64("vertex"), F.col(count)).cast("int")


def _linked(members: DataFrame, cells: DataFrame, size: int, percent: int) -> DataFrame:
    """For each cell (component, i, j) of vertices: links (a, b) from a vertex to the first that it is connected to."""
    rows = (members.join(cells, "vertex").select("component", "i", "j", "vertex", "bytes")
            .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "vertex"))

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TextHasher()
        for _, (vertices, found) in grouped(batches, 3):
            sets = [np.unique(shingles(hasher.words(text.translate(ASCII_LOWER)), size)) for text in found]
            roots = linked_roots(sets, percent)
            pairs = [(vertices[i], vertices[r]) for i, r in enumerate(roots) if i != r]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pairs)], names=["a", "b"])

    return rows.mapInArrow(confirm, "a long, b long")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates (five words, 80 %), with all its columns."""
    dropped = materialize(group_near_duplicates(docs).filter("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct(),
                          docs.sparkSession, "near_duplicates", "dropped")  # of a known size when its join is planned
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return group_near_duplicates(read_table(spark, root, "documents"), size=3, percent=85)
