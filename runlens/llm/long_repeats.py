"""Long exact repeats: a logarithmic family of sparse suffix arrays finds strings that occur twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.buckets import bucketed
from runlens.llm.text import TextHasher, map_batches, signed, utf8
from runlens.session import materialize
from runlens.sources.tables import read_table

LENGTH = 200  # bytes of a repeat
GRAM = 32  # bytes at a suffix's start by which the arrays are sorted
BATCHES = 2
# Suffixes with one start and different surroundings that a task compares at once; beyond that,
# their windows are compared as rows of a table.
AT_ONCE = 20_000
ENTRY = "gram long, region long, text_key long, at int, windows int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from running minima within blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def chosen_suffixes(hasher: TextHasher, text: bytes) -> tuple[np.ndarray, ...]:
    """The suffixes that stand for all windows of ``LENGTH`` bytes: gram, region, at, windows.

    Each window is assigned to the suffix in it whose first ``GRAM`` bytes have the smallest hash,
    so equal windows are assigned to suffixes with equal starts, wherever they occur. A suffix
    stands for ``windows`` windows in a row from ``at`` on; ``region`` hashes all their bytes.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < LENGTH:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2
    sums = hasher.sums(data)
    place = np.arange(len(data) - GRAM + 1)
    grams = hasher.ranges(sums, place, place + GRAM)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    suffix = (sliding_minimum(order, LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(suffix, prepend=-1))
    after = np.append(first[1:], len(suffix))
    return grams[suffix[first]], hasher.ranges(sums, first, after - 1 + LENGTH), first, after - first


class SuffixLevels:
    """Suffix arrays of batches of texts, each sorted by the suffixes' starts, as bucketed tables.

    A new batch is merge-scanned against every level and itself for starts that occur again. Before
    the next batch comes, levels of equal size merge into one of double size, so ``n`` batches lie
    in about log2(n) levels and each suffix is rewritten as often. Buckets keep equal starts
    together, so scans need no shuffle.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []  # batches held and table, the largest first
        self.matches: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._sorted(a.unionByName(b))))
        new = self._sorted(suffixes)
        known = new.groupBy("gram").count().filter("count > 1").select("gram")
        older = []
        if self.levels:
            old = reduce(DataFrame.unionByName, [level for _, level in self.levels])
            known = known.unionByName(old.select("gram"))
            # Starts that occurred twice before have been reported already.
            once = old.groupBy("gram").count().filter("count = 1")
            older = [old.join(once, "gram", "left_semi").join(new, "gram", "left_semi")]
        found = reduce(DataFrame.unionByName, older, new.join(known, "gram", "left_semi"))
        self.matches.append(materialize(found, self.spark, "long_repeats", "matches"))
        self.levels.append((1, new))

    def repeated(self) -> DataFrame:
        """All suffixes whose start occurs more than once in what was added, each one time."""
        return reduce(DataFrame.unionByName, self.matches)

    def _sorted(self, suffixes: DataFrame) -> DataFrame:
        return bucketed(suffixes, "gram", "long_repeats")


def find_repeats(texts: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Spans (text_key, at, windows): windows of ``LENGTH`` bytes from ``at`` on that also start elsewhere.

    ``texts`` has text_key and bytes. Suffixes whose whole region occurs twice settle all their
    windows at once. Where only the start is shared, one copy of each region goes to its start's
    group and the windows themselves are compared there.
    """
    def suffixes():
        hasher = TextHasher()

        def batch(c: dict[str, list]) -> dict[str, list]:
            found = [chosen_suffixes(hasher, text) for text in c["bytes"]]
            columns = [np.concatenate(x) for x in zip(*found)]
            keys = np.repeat(np.array(c["text_key"], dtype=np.int64), [len(f[0]) for f in found])
            return dict(gram=signed(columns[0]), region=signed(columns[1]), text_key=keys, at=columns[2], windows=columns[3])

        return batch

    index = SuffixLevels(texts.sparkSession)
    for i in range(batches):
        index.add(map_batches(texts.filter(F.pmod("text_key", F.lit(batches)) == i), suffixes, ENTRY))
    repeated = index.repeated()

    where = F.struct("text_key", "at", "windows")
    regions = repeated.groupBy("gram", "region").agg(F.count(F.lit(1)).alias("copies"), F.min(where).alias("one"))
    whole = repeated.join(regions.filter("copies > 1"), ["gram", "region"], "left_semi").select("text_key", "at", "windows")
    several = regions.groupBy("gram").agg(F.count(F.lit(1)).alias("regions")).filter("regions > 1")
    parts = regions.join(several, "gram", "left_semi").select("gram", "one.*")
    found = materialize(_compare_windows(texts, parts), texts.sparkSession, "long_repeats", "windows")
    rest = found.filter("hash IS NOT NULL")
    twice = rest.groupBy("hash").count().filter("count > 1")
    return (whole.unionByName(found.filter("hash IS NULL").drop("hash"))
            .unionByName(rest.join(twice, "hash", "left_semi").drop("hash")))


def _compare_windows(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Windows of the regions in ``parts`` that repeat within their gram; with a hash where undecided."""
    wanted = parts.groupBy("text_key").agg(F.collect_list(F.struct("gram", "at", "windows")).alias("parts"))
    regions = (texts.dropDuplicates(["text_key"]).join(wanted, "text_key").select("text_key", "bytes", F.explode("parts").alias("p"))
               .select("p.gram", "text_key", "p.at", F.expr("substring(bytes, p.at + 1, p.windows - 1 + %d)" % LENGTH).alias("bytes")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, schema = TextHasher(), pa.schema([("text_key", pa.int64()), ("at", pa.int32()), ("windows", pa.int32()), ("hash", pa.int64())])

        def rows(group: list[tuple], decided: bool) -> pa.RecordBatch:
            hashes, keys, places = [], [], []
            for key, at, data in group:
                data = np.frombuffer(data, dtype=np.uint8)
                start = np.arange(len(data) - LENGTH + 1)
                hashes.append(hasher.ranges(hasher.sums(data), start, start + LENGTH))
                keys.append(np.full(len(start), key))
                places.append(at + start)
            found, key, place = map(np.concatenate, (hashes, keys, places))
            if not decided:
                return pa.RecordBatch.from_arrays([pa.array(key), pa.array(place, pa.int32()), pa.array(np.ones(len(key)), pa.int32()), pa.array(signed(found))], schema=schema)
            _, inverse, count = np.unique(found, return_inverse=True, return_counts=True)
            again = count[inverse] > 1
            key, place = key[again], place[again]
            first = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(place) != 1))[: len(key)])
            sizes = np.diff(np.append(first, len(key)))
            return pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(place[first], pa.int32()), pa.array(sizes, pa.int32()), pa.nulls(len(first), pa.int64())], schema=schema)

        last, group, large = None, [], False
        for batch in batches:
            for gram, key, at, data in zip(*(c.to_pylist() for c in batch.columns)):
                if gram != last:
                    if group:
                        yield rows(group, not large)
                    last, group, large = gram, [], False
                elif len(group) == AT_ONCE:
                    yield rows(group, False)
                    group, large = [], True
                group.append((key, at, data))
        if group:
            yield rows(group, not large)

    return regions.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "text_key long, at int, windows int, hash long")


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """What is left of each text without the bytes of strings of 200 bytes that also start elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept (the bytes left) and their
    SHA-256. All occurrences go, the first too; strings are judged on the given texts, and never
    reach from one text into another. NULL and short texts lose nothing. Rows that repeat a doc_id
    are texts of their own, so a repeated row of 200 bytes or more loses everything. Bytes that
    are left may begin or end inside a character.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), utf8("text").alias("bytes"))
    spans = find_repeats(texts, batches).groupBy("text_key").agg(F.collect_list(F.struct("at", "windows")).alias("spans"))

    def cut():
        def one(text: bytes, spans: list[dict] | None) -> tuple:
            if not spans:
                return len(text), 0, 0, text, hashlib.sha256(text).hexdigest()
            depth = np.zeros(len(text) + 1, dtype=np.int32)
            at, windows = (np.array([s[name] for s in spans]) for name in ("at", "windows"))
            np.add.at(depth, at, 1)
            np.add.at(depth, at + windows - 1 + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            left = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            return len(text), int(gone.sum()), runs, left, hashlib.sha256(left).hexdigest()

        names = ("n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
        return lambda c: dict(zip(names, zip(*map(one, c["bytes"], c["spans"])))) | {"doc_id": c["doc_id"]}

    return map_batches(texts.join(spans, "text_key", "left").select("doc_id", "bytes", "spans"), cut,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def long_repeats(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeats(read_table(spark, root, "documents")).drop("kept")
