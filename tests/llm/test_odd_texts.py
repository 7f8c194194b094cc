"""Very long texts, clashing columns and the training order from the mix to the sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from runlens.llm import curriculum, line_labels, packing, toxicity
from runlens.session import run_folder
from tests.llm.rows import odd_texts, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_very_long_white_space_is_packed_whole(spark):
    texts = [" " * 1_000_000 + "end", "a\n" + "\n" * 600_000, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {r.doc_id: r.n for r in packing.pack_documents(docs, TOKENIZER).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert held == {i: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for i, text in enumerate(texts)}


@pytest.mark.parametrize("column", ["quality", "toxic", "label", "bytes"])
def test_models_are_learned_beside_columns_of_the_same_name(spark, column):
    rows = [(i, text, "x") for i, text, _ in odd_texts()] + [(20, "word one\n" * 100_000, "x")]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {column} string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 21)], "doc_id long, quality int, toxic int")
    judged = line_labels.judge_documents(docs, line_labels.learn_line_model(docs, labels)).collect()
    assert len(judged) == len(rows) and next(r.n_words for r in judged if r.doc_id == 20) == 200_000
    assert toxicity.score_documents(docs, toxicity.learn_toxicity(docs, labels)).count() == len(rows)


def test_sequences_follow_the_training_order(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 40 + i % 9), "ab"[i % 2], 0) for i in range(400)], "doc_id long, text string, source string, n int")
    folder = run_folder(spark, "test_order")
    mixed = curriculum.mix_sources(docs)
    # One file per range of positions, as a cluster would write them.
    mixed.withColumn("n", F.monotonically_increasing_id()).write.option("maxRecordsPerFile", 60).parquet(folder)
    stored = spark.read.parquet(folder)
    order = [r.n for r in curriculum.in_file_order(stored).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()]
    assert order == sorted(order) and len(order) > 500

    monkeypatch.setattr(packing, "GROUP_TOKENS", 6000)  # texts are drawn at random within two groups
    place = defaultdict(list)
    for r in stored.collect():
        place[r.doc_id].append(r.n)
    pieces = corpus_pipeline.packed_sequences(spark, stored.where("true"), "").collect()
    first = [min(place[p.doc_id]) / max(order) for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)) if len(place[p.doc_id]) == 1]
    third = len(first) // 3
    assert max(first[: third // 2]) < min(first[-third // 2 :])


def similar_passages(rows, size=50):
    """Documents with ``size`` words that are similar to as many words of another one, by comparing all of them."""
    sets = {}
    for doc_id, text, _ in rows:
        words = text.split(" ")
        runs = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        sets[doc_id] = [set(runs[i : i + size - 4]) for i in range(len(runs) - size + 5)]
    return {a for a, own in sets.items() for b, others in sets.items() if a != b
            and any(len(x & y) >= 0.8 * len(x | y) for x in own for y in others)}
