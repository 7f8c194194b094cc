"""Phrase mining: word sequences that occur far more often than their parts would meet by chance.

Tasks count phrases in a HAT-trie: hash containers under a shallow trie over word numbers. A container
that grows too large bursts into smaller ones, and when the trie is full its largest subtrees are
written out as sorted runs. Runs are dealt out by the first two words of their phrases, and counts of
equal phrases are added up within each of these prefix partitions.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.text import ASCII_LOWER, utf8
from runlens.session import materialize
from runlens.sources.tables import read_table

LONGEST, LEAST_COUNT, TOP = 3, 10, 2000
CONTAINED_PERCENT = 50
# Texts are read with A-Z lower-cased, a line end for all that ends a piece and a space for a tab.
PLAIN = ASCII_LOWER.translate(bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" "))
PORTION = re.compile(rb".{1,1000000}[^ \n]*", re.DOTALL)  # ends with a word
BREAK = 0  # the number of the end of a piece
# A phrase is a key of three word numbers, 21 bits each; a trie node has one child per 7 bits.
WORD_BITS, NODE_BITS = 21, 7
MAX_WORDS = 1 << 18
BLOCK = 100_000
BURST, RUN_ENTRIES, MAX_ENTRIES = 1 << 13, 1 << 17, 400_000
# Runs are cut into so many prefix partitions, which is also the most tasks that can merge them.
PREFIXES = 2048


class Vocabulary(dict):
    """Numbers the words of one language as they come; ``known`` lists those of all languages."""

    def __init__(self, lang: int, known: list[tuple[bytes, int, int]]) -> None:
        super().__init__({b"\n": BREAK})
        self.lang, self.known = lang, known

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.known)
        self.known.append((word, self.lang, zlib.crc32(word)))
        return number


class PhraseTrie:
    """Counts of phrase keys: inner nodes are lists of children, leaves are hash containers."""

    def __init__(self) -> None:
        self.root: list = [{}]
        self.entries = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of ascending keys."""
        self._add(self.root, 0, keys, counts, LONGEST * WORD_BITS)

    def _add(self, parent: list, place: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> None:
        node = parent[place]
        if isinstance(node, dict):
            before = len(node)
            for key, count in zip(keys.tolist(), counts.tolist()):
                node[key] = node.get(key, 0) + count
            self.entries += len(node) - before
            if len(node) > BURST and bits:
                self.entries -= len(node)
                parent[place] = [{} for _ in range(1 << NODE_BITS)]
                self._add(parent, place, *_sorted_run([node]), bits)
            return
        bits -= NODE_BITS
        digits = keys >> bits & (1 << NODE_BITS) - 1
        cuts = np.flatnonzero(np.diff(digits, prepend=-1, append=-1)).tolist()
        for start, end in zip(cuts, cuts[1:]):
            self._add(node, int(digits[start]), keys[start:end], counts[start:end], bits)

    def spill(self, left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees until ``left`` entries stay, as sorted runs."""
        taken, size = [], 0
        for parent, place in sorted(self._leaves(self.root), key=lambda leaf: -len(leaf[0][leaf[1]])):
            if self.entries <= left:
                break
            taken.append(parent[place])
            size += len(parent[place])
            self.entries -= len(parent[place])
            parent[place] = {}
            if size >= RUN_ENTRIES:
                yield _sorted_run(taken)
                taken, size = [], 0
        if taken:
            yield _sorted_run(taken)

    def _leaves(self, node: list) -> Iterator[tuple[list, int]]:
        for place, child in enumerate(node):
            if isinstance(child, dict):
                yield node, place
            else:
                yield from self._leaves(child)


def _sorted_run(containers: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    size = sum(map(len, containers))
    keys = np.fromiter(chain.from_iterable(containers), np.int64, size)
    counts = np.fromiter(chain.from_iterable(c.values() for c in containers), np.int64, size)
    order = np.argsort(keys)
    return keys[order], counts[order]


def phrase_keys(words: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all phrases that begin at the first ``starts`` words and cross no break."""
    padded = np.append(words, np.zeros(LONGEST, np.int64))
    key, made = np.zeros(starts, np.int64), []
    inside = np.ones(starts, dtype=bool)
    for i in range(LONGEST):
        word = padded[i : i + starts]
        inside = inside & (word != BREAK)
        key = key | word << WORD_BITS * (LONGEST - 1 - i)
        made.append(key[inside])
    return np.unique(np.concatenate(made), return_counts=True)


class PhraseCounter:
    """Phrase counts of a stream of texts. What memory cannot hold is written out on the way."""

    def __init__(self, partitions: int) -> None:
        self.partitions, self.trie = partitions, PhraseTrie()
        self.langs: dict[str, int] = {}
        self.totals: list[int] = []
        self.waiting: list[int] = []
        self._number_anew()

    def _number_anew(self) -> None:
        self.known: list[tuple[bytes, int, int]] = [(b"", 0, 0)]
        self.vocabularies: dict[int, Vocabulary] = {}

    def _vocabulary(self, lang: int) -> Vocabulary:
        if lang not in self.vocabularies:
            self.vocabularies[lang] = Vocabulary(lang, self.known)
        return self.vocabularies[lang]

    def read(self, lang: str, text: bytes) -> Iterator[tuple[int, str, bytes]]:
        """Count the phrases of a text; yields runs as (partition, language, lines)."""
        spoken = self.langs.setdefault(lang, len(self.langs))
        if spoken == len(self.totals):
            self.totals.append(0)
        portions = (m[0].replace(b"\n", b" \n ").split(b" ") for m in PORTION.finditer(text.translate(PLAIN)))
        tokens = filter(None, chain.from_iterable(portions))
        while numbers := list(map(self._vocabulary(spoken).__getitem__, islice(tokens, BLOCK))):
            self.totals[spoken] += len(numbers) - numbers.count(BREAK)
            self.waiting += numbers
            if len(self.waiting) >= BLOCK:
                yield from self._count(LONGEST - 1)
        self.waiting += [BREAK] * LONGEST

    def finish(self) -> Iterator[tuple[int, str, bytes]]:
        """All that is left; the empty phrase stands for the number of words."""
        yield from self._count(0)
        yield from self._write(0)
        for lang, total in zip(self.langs, self.totals):
            yield 0, lang, b"\t%d" % total

    def _count(self, keep: int) -> Iterator[tuple[int, str, bytes]]:
        """Count all phrases but those that begin at the last ``keep`` words, which may go on."""
        words = np.array(self.waiting, dtype=np.int64)
        starts = len(words) - keep
        self.trie.add(*phrase_keys(words, starts))
        self.waiting = self.waiting[starts:]
        if len(self.known) > MAX_WORDS:
            yield from self._write(0)
            held = [self.known[number] for number in self.waiting]
            self._number_anew()
            self.waiting = [self._vocabulary(lang)[word] if word else BREAK for word, lang, _ in held]
        elif self.trie.entries > MAX_ENTRIES:
            yield from self._write(MAX_ENTRIES // 2)

    def _write(self, left: int) -> Iterator[tuple[int, str, bytes]]:
        """Spill the trie down to ``left`` entries, each run cut by prefix partition and language.

        A run has one phrase per line, with a tab and its count where that is not 1.
        """
        words, langs, drawn = zip(*self.known)
        langs, drawn, names = np.array(langs), np.array(drawn, dtype=np.int64), list(self.langs)
        first = np.array(words, dtype=object)
        later = np.array([word and b" " + word for word in words], dtype=object)
        for keys, counts in self.trie.spill(left):
            numbers = [keys >> WORD_BITS * i & (1 << WORD_BITS) - 1 for i in reversed(range(LONGEST))]
            partition = (drawn[numbers[0]] * 31 + drawn[numbers[1]]) % self.partitions
            run = partition * len(names) + langs[numbers[0]]
            order = np.argsort(run, kind="stable")
            ends = np.full(len(keys), b"\n", dtype=object)
            ends[counts > 1] = [b"\t%d\n" % count for count in counts[counts > 1].tolist()]
            lines = np.stack([first[numbers[0]], *[later[n] for n in numbers[1:]], ends], axis=1)[order]
            cuts = np.flatnonzero(np.diff(run[order], prepend=-1, append=-1)).tolist()
            for start, end in zip(cuts, cuts[1:]):
                at, lang = divmod(int(run[order[start]]), len(names))
                yield at, names[lang], b"".join(lines[start:end].ravel().tolist())[:-1]


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, partitions: int = PREFIXES) -> DataFrame:
    """lang, phrase and f, the occurrences of every phrase of up to three words found ``least`` times.

    The empty phrase of a language has its number of words. More ``partitions`` suit corpora of many terabytes; they
    make more and shorter runs.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(partitions)

        def batch(runs: Iterator[tuple[int, str, bytes]]) -> Iterator[pa.RecordBatch]:
            while rows := list(islice(runs, 2000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.binary()))],
                                                 names=["partition", "lang", "run"])

        for held in batches:
            for lang, text in zip(*held.columns):  # one text at a time leaves Arrow's memory
                yield from batch(counter.read(lang.as_py(), text.as_py()))
        yield from batch(counter.finish())

    runs = docs.select(F.coalesce("lang", F.lit("und")), utf8("text")).mapInArrow(run, "partition long, lang string, run binary")
    line = F.split(F.col("run").cast("string"), "\n")
    count = F.when(F.contains(F.col("line"), F.lit("\t")), F.substring_index("line", "\t", -1).cast("long")).otherwise(1)
    return (runs.repartition("partition").select("partition", "lang", F.explode(line).alias("line"))
            .select("partition", "lang", F.substring_index("line", "\t", 1).alias("phrase"), count.alias("f"))
            .groupBy("partition", "lang", "phrase").agg(F.sum("f").alias("f"))
            .where(F.col("f") >= least).drop("partition"))


def _words(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language by how much more often they occur than by chance.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends; phrases are two or three words of
    one piece, found at least 10 times. a counts the phrase, l and r its two parts at the cut with the
    lowest score, floor(10**6 * a * a / (l * r)), and n all words of the language. A phrase goes if a
    longer one around it occurs at least half as often.

    NULL texts are empty and a NULL lang is ``und``; repeated rows count each time; other columns are
    ignored. A language without such phrases gives no rows.
    """
    found = materialize(count_phrases(docs), docs.sparkSession, "collocations", "phrases")
    size = F.size("words")
    candidates = found.where("phrase <> ''").withColumn("words", F.split("phrase", " ")).where(size > 1)
    cuts = (candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("head"), _words(F.col("k") + 1, size - F.col("k")).alias("tail")))
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = found.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    a, l, r = (f"cast({c} as decimal(20,0))" for c in "alr")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .withColumn("score", F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: _words(at, n))))
    around = (candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = found.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    return collocations(read_table(spark, root, "documents"))
