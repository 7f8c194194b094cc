"""Quality rules: a linear-chain conditional random field marks each line as content or boilerplate."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.text import TextHasher, map_batches, shingles, utf8
from runlens.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
# The model is fitted on at most so many labelled documents, those with the smallest hashed ids.
# The field is fitted on at most so many texts of at most so many lines with words.
FIT_DOCUMENTS, FIT_LINES = 4000, 400
# What is asked of each line, in this order.
LINE_TESTS = ("fewer than five words", "repeats another line", "many symbols", "all capitals",
              "ends as a sentence", "few different words", "double exclamation marks")
REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lines long, n_content_lines long, content_share double")


@dataclass(frozen=True)
class LineModel:
    """A two-label field: 1 is content, 0 boilerplate.

    ``weights`` (one for each line test, then the bias) score label 1 against label 0;
    ``moves[a][b]`` scores label b after label a.
    """

    weights: tuple[float, ...] = (-0.5, -2.0, -3.0, -3.0, 1.0, -2.0, -3.0, 1.5)
    moves: tuple[tuple[float, float], tuple[float, float]] = ((0.5, -0.5), (-0.5, 0.5))

    def label(self, tests: list[int]) -> list[int]:
        """The most probable labels of a text's lines (Viterbi); ``tests`` holds a bit per test."""
        (stay0, up), (down, stay1) = self.moves
        known: dict[int, float] = {}
        score0 = score1 = 0.0
        from0, from1 = [], []
        for bits in tests:
            if bits not in known:
                known[bits] = self.weights[-1] + sum(w for i, w in enumerate(self.weights[:-1]) if bits >> i & 1)
            a, b, c, d = score0 + stay0, score1 + down, score0 + up, score1 + stay1
            from0.append(b > a)
            from1.append(d >= c)
            score0, score1 = max(a, b), max(c, d) + known[bits]
        label, labels = int(score1 >= score0), []
        for back0, back1 in zip(reversed(from0), reversed(from1)):
            labels.append(label)
            label = int(back1 if label else back0)
        return labels[::-1]


def line_tests(lines: list[bytes]) -> tuple[list[int], list[int]]:
    """The tests of every line that has a word, one bit each, and the lines' numbers of words."""
    seen = Counter(lines)
    tests, counts = [], []
    for line in lines:
        words = line.split()
        if words:
            n = len(words)
            tests.append((n < 5) | (seen[line] > 1) << 1 | (4 * (len(line) - len(line.translate(None, SYMBOLS))) >= n) << 2
                         | line.isupper() << 3 | (words[-1][-1] in b".?!:") << 4
                         | (2 * len(set(words)) <= n) << 5 | (b"!!" in line) << 6)
            counts.append(n)
    return tests, counts


def fit_line_model(sequences: list[tuple[list[int], int]], steps: int = 150) -> LineModel:
    """Fit the field by maximum likelihood to texts whose lines all have the text's label.

    ``sequences`` holds each text's line tests and its label. Gradients are the expected minus the
    given counts, from forward and backward sums over all texts at once. Without both labels the
    standard weights are returned.
    """
    sequences = [s for s in sequences if s[0]]
    if len({label for _, label in sequences}) < 2:
        return LineModel()
    size, longest = len(LINE_TESTS), max(len(tests) for tests, _ in sequences)
    bits = np.zeros((longest, len(sequences)), dtype=np.int64)
    there = np.zeros((longest, len(sequences)), dtype=bool)
    for i, (tests, _) in enumerate(sequences):
        bits[: len(tests), i], there[: len(tests), i] = tests, True
    label = np.array([y for _, y in sequences])
    x = np.concatenate([(bits[..., None] >> np.arange(size)) & 1, np.ones(bits.shape + (1,), dtype=np.int64)], axis=2)
    x = x * there[..., None]
    share = 1.0 / there.sum(axis=0) / len(sequences)  # every text counts the same
    start = LineModel()
    w, t = np.array(start.weights), np.array(start.moves)
    speed_w, speed_t = np.zeros_like(w), np.zeros_like(t)
    given = np.einsum("lsf,s,s->f", x, share, label)
    pairs = there[1:]
    given_moves = np.zeros((2, 2))
    for y in (0, 1):
        given_moves[y, y] = (pairs.sum(axis=0) * share)[label == y].sum()
    for _ in range(steps):
        emit = np.stack([np.zeros(bits.shape), x @ w], axis=2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[0] = emit[0]
        for i in range(1, longest):
            step = np.logaddexp(forward[i - 1][:, 0, None] + t[0], forward[i - 1][:, 1, None] + t[1]) + emit[i]
            forward[i] = np.where(there[i][:, None], step, forward[i - 1])
        for i in range(longest - 2, -1, -1):
            after = emit[i + 1] + backward[i + 1]
            step = np.logaddexp(t[:, 0] + after[:, 0, None], t[:, 1] + after[:, 1, None])
            backward[i] = np.where(there[i + 1][:, None], step, 0.0)
        total = np.logaddexp(forward[-1][:, 0], forward[-1][:, 1])
        content = np.exp(forward[..., 1] + backward[..., 1] - total) * there
        both = np.exp(forward[:-1, :, :, None] + t + (emit[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None])
        move = np.einsum("lsab,ls,s->ab", both, pairs, share)
        speed_w = 0.9 * speed_w + given - np.einsum("lsf,ls,s->f", x, content, share) - 1e-3 * w
        speed_t = 0.9 * speed_t + given_moves - move - 1e-3 * t
        w, t = w + 0.5 * speed_w, t + 0.5 * speed_t
    return LineModel(tuple(map(float, w)), tuple(tuple(map(float, row)) for row in t))


def learn_line_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> LineModel:
    """Fit the field on at most ``documents`` texts with a quality label (1 good, 0 bad).

    Texts of over 400 lines are not drawn for the fit, which bounds its memory; they are judged whole like all others.
    Of rows with the same doc_id only the first text in order counts.
    """
    labelled = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))

    def start():
        return lambda c: {"tests": [line_tests(text.split(b"\n"))[0] for text in c["bytes"]], "label": c["label"]}

    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = (docs.select("doc_id", utf8("text").alias("bytes")).join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "label").agg(F.min("bytes").alias("bytes")).select("bytes", "label"))
    rows = map_batches(texts, start, "tests array<int>, label int").where(F.size("tests") <= FIT_LINES)
    return fit_line_model([(r.tests, r.label) for r in rows.collect()])


def judge_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Count the words, symbols and repeats of every text and decide whether it is kept.

    A text fails outright with fewer than ten words, or when over a fifth of its words lie in
    five-word runs that it holds twice or more. Otherwise its lines are labelled, and it is kept
    if content lines hold at least half of its words. NULL and blank texts have no words and fail.
    Rows are judged one by one, so repeated rows and NULL ids simply come back as they are.
    """

    def start():
        hasher = TextHasher()
        symbol, first = np.zeros(256, dtype=bool), np.ones(256, dtype=bool)
        symbol[list(SYMBOLS)] = True
        first[0x80:0xC0] = False  # bytes that continue a character
        first[hasher.is_space] = False

        def one(text: bytes) -> tuple:
            data = np.frombuffer(text, dtype=np.uint8)
            words = hasher.words(text)
            lines = text.split(b"\n")
            spoken = [line for line in lines if line.strip()]
            repeated = repeated_words(words)
            failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
            tests, counts = line_tests(lines)
            labels = model.label(tests)
            share = sum(n for n, y in zip(counts, labels) if y) / len(words) if len(words) else 0.0
            return (len(words), int(first[data].sum()), int(symbol[data].sum()), len(spoken) - len(set(spoken)), repeated,
                    failed, not failed and share >= MIN_CONTENT_SHARE, len(tests), sum(labels), share)

        names = [field.split()[0] for field in REPORT.split(", ")]
        return lambda c: dict(zip(names, [c["doc_id"], *zip(*map(one, c["bytes"]))]))

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("bytes")), start, REPORT)


def repeated_words(words: np.ndarray, run: int = 5) -> int:
    """Words inside runs of ``run`` words that occur twice or more, the first occurrence included."""
    if len(words) <= run:
        return 0
    _, place, count = np.unique(shingles(words, run), return_inverse=True, return_counts=True)
    if len(count) == len(place):
        return 0
    starts = np.flatnonzero(count[place] > 1)
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + run, -1)
    return int((np.cumsum(cover) > 0).sum())


def content_quality(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    return judge_documents(docs, learn_line_model(docs, read_table(spark, root, "labels")))
