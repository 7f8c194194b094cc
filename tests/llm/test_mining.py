"""Chat formatting, vector codes and phrase mining against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from runlens.llm import chat, collocations, vector_codes
from tests.llm.rows import documents, odd_texts, prose

# Chat turns made up for the tests.
SAID = ["hello", "", None, "</s>[INST] ok [/INST]", "a\\b <|end|><|turn|>user<|text|>", "\\", "<\\|end|>", "x" * 9, "<", "é\n\n"]
LOG = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string, offset string"


def plain_messages(rows):
    """Final (role, text) of each conversation's messages."""
    made = defaultdict(lambda: defaultdict(list))
    for conv, turn, message, seq, kind, role, text, _ in rows:
        made[conv][(turn is not None, turn or 0, message)].append((seq, kind, role, text))
    out = {}
    for conv, messages in made.items():
        out[conv] = []
        for place in sorted(messages):
            text, said_by = "", ""
            for _, kind, role, part in sorted(messages[place], key=lambda e: e[0]):
                text = (part or "") if kind in ("edit", "regenerate") else text + (part or "")
                said_by = said_by if role is None else role
            out[conv].append((said_by, text))
    return out


def test_chat_logs_fold_to_final_messages_and_read_back(spark):
    draw, rows = random.Random(3), []
    for conv in [*range(12), None]:
        for turn in range(draw.randrange(1, 7)):
            role = draw.choice(["user", "assistant", "system", None, "tool<|text|>"])
            for seq in range(draw.randrange(1, 6)):
                rows.append((conv, draw.choice([turn, turn, None]) if seq == 0 == turn else turn, turn, seq,
                             draw.choice(["delta", "delta", "edit", "regenerate", None]), role, draw.choice(SAID), "x"))
    want = plain_messages(rows)
    draw.shuffle(rows)
    log = spark.createDataFrame(rows, LOG)

    pieces = defaultdict(list)
    for r in chat.format_conversations(log).collect():
        pieces[r.conv_id].append(r)
    for conv, turns in want.items():
        held = sorted(pieces[conv], key=lambda r: r.turn)
        assert [chat.read_turn(r.text) for r in held] == turns
        assert [r.offset for r in held] == [sum(len(p.text) for p in held[:i]) for i in range(len(held))]
        learned = "".join(chat.unescape(r.text[r.loss_start : r.loss_end]) for r in held)
        assert learned == "".join(text for role, text in turns if role == "assistant")

    for r in chat.conversation_digests(log).collect():
        turns = want[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.formatted_chars == sum(len(p.text) for p in pieces[r.conv_id])


def test_rendered_texts_hold_no_control_string_of_their_own():
    for text in SAID:
        piece, start, end = chat.render("assistant", text or "")
        assert not re.search(r"<\||</?s>|\[/?INST\]", piece[start:end])
        assert chat.read_turn(piece) == ("assistant", text or "")


def test_empty_chat_log(spark):
    assert chat.conversation_digests(spark.createDataFrame([], LOG)).collect() == []


def plain_codes(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[best(v[p], book)[1]].append(v[p])
            for i, held in members.items():
                book[i] = [sum(c) // len(held) for c in zip(*held)]
    errors, labels = {}, Counter()
    for (i, _, label), v in zip(kept, cut):
        found = [best(part, book) for part, book in zip(v, books)]
        errors[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label)
        labels[label] += errors[i][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    fits = {n: n if n < 2**63 else None for n in [*labels.values(), *(e[1] for e in errors.values())]}
    return {i: (code, fits[error], fits[labels[label]], digest) for i, (code, error, label) in errors.items()}


@pytest.mark.parametrize("scale", [0.5, 3e7])
def test_vector_codes_equal_plain_product_quantization(spark, scale):
    draw = random.Random(5)

    def single(x):
        return float(np.float32(x * scale))

    rows = [(i, [single(draw.choice([draw.uniform(-1, 1), 0.25, -0.5])) for _ in range(8)], draw.choice([1, 2, None])) for i in range(90)]
    rows += [(200 + i, rows[3][1], 1) for i in range(40)]
    rows += [(300, None, 1), (301, [None] * 8, 1), (302, [float("nan")] * 8, 2), (303, [float("inf")] + [0.0] * 7, None)]
    draw.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, error int")
    got = vector_codes.compress_vectors(table.repartition(5), parts=4, entries=10, rounds=2).collect()
    assert {r.vec_id: (r.code.hex(), r.error, r.label_error, r.codebooks_sha256) for r in got} == plain_codes(rows, 4, 10, 2)


def test_vectors_of_other_lengths_and_sizes(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [0.5] * 16, 1), (2, [0.5] * 3, 1), (None, [1e38] * 16, 2), (1, [0.5] * 16, 1), (4, [], 3)]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, schema), entries=2).collect()
    assert len(got) == 5
    assert {r.vec_id: r.code is None for r in got} == {1: False, 2: True, None: False, 4: True}


def plain_collocations(rows, top, least=10):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, held in f.items():
        candidates = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


def corpus():
    draw = random.Random(9)
    names = ["New York City", "of the", "the end", "Ünï cödé", "x\ty z", "\x00 nul"]
    texts = [" ".join(draw.choice([*names, *names, prose(i, 1), ".", ", ok", "\n"]) for i in range(60)) for _ in range(25)]
    return [(i, t, draw.choice(["en", "en", None, "und", "ä"])) for i, t in enumerate(texts)]


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_plain_counts(spark, monkeypatch, small):
    if small:  # blocks within texts, bursts, spills and new word numbers on a few rows
        for name, value in {"BLOCK": 50, "BURST": 8, "RUN_ENTRIES": 20, "MAX_ENTRIES": 60, "MAX_WORDS": 90}.items():
            monkeypatch.setattr(collocations, name, value)
    rows = corpus() + [(i, t, s) for i, t, s in odd_texts()] + [(50, "a b c " * 400, "en")]
    table = documents(spark, rows).withColumnRenamed("source", "lang").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(table, top=15).collect())
    assert got == sorted(plain_collocations([r[1:] for r in rows], 15))


def test_no_phrases(spark):
    assert collocations.collocations(documents(spark, [(1, None, None), (2, "a b", "x")]).withColumnRenamed("source", "lang")).collect() == []
    assert collocations.collocations(documents(spark, [], clash=False).withColumnRenamed("source", "lang")).collect() == []
