"""Exact, near and passage duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import exact_duplicates, long_repeats, near_duplicates
from runlens.llm.components import connected_components
from tests.llm.rows import documents, edited, odd_texts, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def joined(links):
    """The smallest vertex that each vertex reaches."""
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)], [(50, i) for i in range(80)], [(1, 1), (3, 2), (2, 3)],
    [(random.Random(i).randrange(200), random.Random(-i - 1).randrange(200)) for i in range(90)]])
def test_components_of_any_shape(spark, links):
    table = spark.createDataFrame([*links, (None, 5), (None, None)], "x long, y long")
    assert {r.vertex: r.component for r in connected_components(table, "tests").collect()} == joined(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long"), "tests").count() == 0


def expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for bare, found in groups.items():
        keep = min(found, key=lambda f: (f[0], f[1], f[2] or 0))[2]
        out += [(f[2], keep, len(found), f[2] == keep, hashlib.sha256(bare.encode()).hexdigest()) for f in found]
    return Counter(out)


@pytest.mark.parametrize("key", [exact_duplicates.content_key, lambda text: F.length(text).cast("string")])
def test_exact_copies_also_when_hashes_collide(spark, key):
    got = exact_duplicates.group_copies(documents(spark), key)
    assert Counter(map(tuple, got.collect())) == expected_copies(odd_texts())


def test_kept_documents_keep_their_columns(spark):
    docs = documents(spark)
    kept = exact_duplicates.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"[ \t-\r]", "", text or "") for _, text, _ in odd_texts()})


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) or frozenset([tuple(words)] if words else [])


def near_rows():
    base = [prose(100 + i, 150) for i in range(6)]
    near = [(100 + 20 * i + j, edited(text, *range(j, j + 3 * (j % 5), 3)), "a") for i, text in enumerate(base) for j in range(20)]
    return [row for row in odd_texts() if row[0] is not None] + near


def test_chain_of_near_duplicates_is_one_component(spark, monkeypatch):
    """Each text is similar to the next ones only, so most members never meet the first one."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    words = prose(8, 260).split()
    places = random.Random(3).sample(range(30), 30)
    rows = [(10 + place, " ".join(words[4 * i : 4 * i + 120]), "a") for i, place in enumerate(places)]
    candidates = spark.createDataFrame([(row[0], 10) for row in rows], "vertex long, component long")
    texts = documents(spark, rows, clash=False).select("doc_id", F.col("text").cast("binary").alias("bytes"))
    links = [tuple(r) for r in near_duplicates.confirm_links(texts, candidates, 5, 80).collect()]
    assert joined(links) == {row[0]: 10 for row in rows}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block, size, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = near_rows()
    sets = {doc_id: shingle_set(text, size) for doc_id, text, _ in rows}
    links = [(a, b) for a in sets for b in sets if sets[a] and sets[b] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = joined(links)
    got = near_duplicates.group_near_duplicates(documents(spark, rows), size, percent).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root.get(r.doc_id, r.doc_id))
        assert r.kept == (r.doc_id == r.component_id)


def test_rows_without_id_never_name_a_group(spark):
    text = prose(9, 50)
    got = near_duplicates.group_near_duplicates(documents(spark, [(None, text, "a"), (4, text, "a"), (None, None, "a")])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(None, 4, False), (4, 4, True), (None, None, True)}


def expected_removal(rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    out = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        left = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize(("batches", "at_once"), [(1, 20_000), (2, 1), (5, 20_000)])
def test_long_repeats_equal_all_windows(spark, monkeypatch, batches, at_once):
    monkeypatch.setattr(long_repeats, "AT_ONCE", at_once)
    rows = odd_texts() + [(200 + i, prose(i, 20) + odd_texts()[0][1][20 * i : 20 * i + 260] + prose(-i, 20), "a") for i in range(8)]
    got = long_repeats.remove_repeats(documents(spark, rows), batches).drop("kept")
    assert Counter(map(tuple, got.collect())) == expected_removal(rows)


def test_levels_merge_like_a_binary_counter(spark):
    levels = long_repeats.SuffixLevels(spark)
    batch = spark.createDataFrame([(1, 2, 3, 4, 5)], long_repeats.ENTRY)
    sizes = []
    for _ in range(6):
        levels.add(batch)
        sizes.append([size for size, _ in levels.levels])
    assert sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
    assert levels.repeated().count() == 6
