"""Toxicity: a weighted finite-state grammar scores the clauses of a text, not its single words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.text import map_batches
from runlens.sources.tables import read_table

# The model is fitted on at most so many labelled documents, those with the smallest hashed ids,
# and keeps at most so many insult words and stems.
FIT_DOCUMENTS = 20_000
LEXICON = 20_000
MIN_TOXIC_DOCUMENTS = 3
MIN_LOG_ODDS = 2.0
FOLDS = 5
# Words whose class a task remembers before it starts anew.
MEMO_WORDS = 500_000
WORDS = re.compile(r"[^\W\d_]+|[.!?;\n]+")

# Closed word classes; insults are learned.
THREAT = "kill hurt beat burn destroy punch shoot hang"
TARGET = "you your yourself he she they him her them his their these those people"
NEGATION = "not no never nobody none without"
REPORT = "said says told called calls quoted wrote claimed according"
CLASSES = {word: name for name, words in (("threat", THREAT), ("target", TARGET), ("negation", NEGATION), ("report", REPORT))
           for word in words.split()}
SYMBOLS = ("other", "insult", "threat", "target", "negation", "report", "end")


@dataclass(frozen=True)
class Transducer:
    """``moves[state, symbol]`` is (next state, factor); without an entry the state stays, with factor 1.

    State 0 is the start.
    """

    moves: dict[tuple[int, str], tuple[int, float]] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        return self.moves.get((state, symbol), (state, 1.0))


def compose(*parts: Transducer) -> Transducer:
    """One transducer that runs all parts side by side and multiplies their factors."""
    start = (0,) * len(parts)
    numbers, moves, order = {start: 0}, {}, [start]
    for states in order:  # grows while it is read
        for symbol in SYMBOLS:
            steps = [part.step(state, symbol) for part, state in zip(parts, states)]
            after = tuple(state for state, _ in steps)
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            moves[numbers[states], symbol] = numbers[after], math.prod(factor for _, factor in steps)
    return Transducer(moves)


# Only insults and threats count; each of the others changes what they count for, up to the clause's end.
HARM = Transducer({(0, s): (0, float(s in ("insult", "threat"))) for s in SYMBOLS})
TARGETED = Transducer({(0, "target"): (1, 1.0), (1, "insult"): (1, 1.5), (1, "end"): (0, 1.0)})
REPORTED = Transducer({(0, "report"): (1, 1.0), (1, "insult"): (1, 0.6), (1, "threat"): (1, 0.6), (1, "end"): (0, 1.0)})
# A negation reaches over three words.
NEGATED = Transducer({(0, "negation"): (3, 1.0)} | {(n, s): (n - 1, 1.0) for n in (1, 2, 3) for s in SYMBOLS}
                     | {(n, s): (n - 1, 0.4) for n in (1, 2, 3) for s in ("insult", "threat")}
                     | {(n, "end"): (0, 1.0) for n in (1, 2, 3)})
GRAMMAR = compose(HARM, TARGETED, REPORTED, NEGATED)
THREAT_STRENGTH = 1.0


def word_keys(word: str) -> tuple[str, ...]:
    """A word counts as itself and as its first five and four letters, which stand for its forms."""
    return (word, *(f"{word[:n]}*" for n in (5, 4) if len(word) >= n))


@dataclass(frozen=True)
class ToxicityModel:
    """``counts`` has the toxic and other documents with each key; ``weights`` the final regression."""

    counts: dict[str, tuple[int, int]] = field(default_factory=dict)
    toxic: int = 0
    other: int = 0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0, -5.0)

    def strength(self, word: str, own: int | None = None) -> float:
        """The word's largest log-odds of toxic documents, 0 below the least that counts.

        ``own`` is the label of the document at hand if it was counted; it is then left out.
        """
        best, a0, b0 = 0.0, self.toxic - (own == 1), self.other - (own == 0)
        for key in word_keys(word):
            if key in self.counts:
                a, b = self.counts[key]
                a, b = a - (own == 1), b - (own == 0)
                if a >= MIN_TOXIC_DOCUMENTS - (own == 1):
                    best = max(best, math.log((a + 0.5) / (a0 + 1)) - math.log((b + 0.5) / (b0 + 1)))
        return best if best >= MIN_LOG_ODDS else 0.0

    def features(self, text: str, memo: dict[str, tuple[str, float]], own: int | None = None) -> tuple[float, ...]:
        """Of the clauses' scores: the sum, the largest, the number above 0, and the sum per word.

        Threats are held until their clause ends; they count if it names a target before or after them.
        """
        tokens = WORDS.findall(text.lower())
        for word in set(tokens).difference(memo):
            if not word[0].isalpha():
                memo[word] = ("end", 0.0)
            elif word in CLASSES:
                memo[word] = (CLASSES[word], THREAT_STRENGTH)
            else:
                strength = self.strength(word, own)
                memo[word] = ("insult" if strength else "other", strength)
        found = [memo[word] for word in tokens]
        moves, state, clause, threats, targeted, scores = GRAMMAR.moves, 0, 0.0, 0.0, False, []
        found.append(("end", 0.0))
        for symbol, strength in found:
            state, factor = moves[state, symbol]
            if factor:
                if symbol == "threat":
                    threats += factor * strength
                else:
                    clause += factor * strength
            elif symbol == "target":
                targeted = True
            elif symbol == "end":
                if targeted:
                    clause += threats
                if clause:
                    scores.append(clause)
                clause, threats, targeted = 0.0, 0.0, False
        total = sum(scores)
        return (math.log1p(total), math.log1p(max(scores, default=0.0)), math.log1p(len(scores)),
                math.log1p(100 * total / (len(tokens) + 20)))

    def score(self, features: tuple[float, ...]) -> float:
        z = self.weights[-1] + sum(w * x for w, x in zip(self.weights, features))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method, the bias last."""
    x = np.column_stack([features, np.ones(len(features))])
    w, keep = np.zeros(x.shape[1]), np.diag([ridge] * features.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + keep, x.T @ (p - labels) + keep @ w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def is_held_out():
    """One document in five, by its id, is kept out of everything that is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn insult words, then the weights of clause scores, from rows that are not held out.

    Each document is scored as if it had not been counted, so that rare words of single documents
    earn no trust. With only one kind of label every score is near 0.
    """
    chosen = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").filter(~is_held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count():
        def batch(c: dict[str, list]) -> dict[str, list]:
            found = Counter()
            for text, toxic in zip(c["text"], c["toxic"]):
                found[("", toxic)] += 1
                found.update((key, toxic) for key in {k for word in set(WORDS.findall(text.lower())) for k in word_keys(word)})
            return {"key": [k for k, _ in found], "toxic": [t for _, t in found], "n": list(found.values())}

        return batch

    by_key = (map_batches(rows, count, "key string, toxic int, n long").groupBy("key")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b")))
    totals = next(iter(by_key.filter("key = ''").collect()), None)
    if not totals or not totals.a or not totals.b:
        return ToxicityModel()
    odds = F.log((F.col("a") + 0.5) / (totals.a + 1)) - F.log((F.col("b") + 0.5) / (totals.b + 1))
    counts = {r.key: (r.a, r.b) for r in by_key.filter((F.col("key") != "") & (F.col("a") >= MIN_TOXIC_DOCUMENTS) & (odds >= MIN_LOG_ODDS))
              .orderBy((odds * F.col("a")).desc(), "key").limit(LEXICON).collect()}
    model = ToxicityModel(counts, totals.a, totals.b)

    def measure():
        memos: tuple[dict, dict] = {}, {}
        return lambda c: {"x": [model.features(text, memos[y], y) for text, y in zip(c["text"], c["toxic"])], "toxic": c["toxic"]}

    seen = map_batches(rows, measure, "x array<double>, toxic int").collect()
    return ToxicityModel(counts, totals.a, totals.b,
                         fit_weights(np.array([r.x for r in seen]), np.array([r.toxic for r in seen], dtype=float)))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text between 0 and 1; 0.5 or more is predicted toxic.

    NULL and empty texts have no clauses and get the lowest score. Rows are scored one by one, so
    repeated rows and NULL ids come back as they are; rows without an id are never held out.
    """

    def start():
        memo: dict[str, tuple[str, float]] = {}

        def batch(c: dict[str, list]) -> dict[str, list]:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            scores = [model.score(model.features(text, memo)) for text in c["text"]]
            return {"doc_id": c["doc_id"], "held_out": c["held_out"], "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

        return batch

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text")),
                       start, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, tuple[str, float]] = {}
        for batch in batches:
            clean = [model.score(model.features(text or "", memo)) < 0.5 for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))
            if len(memo) > MEMO_WORDS:
                memo.clear()

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    return score_documents(docs, learn_toxicity(docs, read_table(spark, root, "labels")))
