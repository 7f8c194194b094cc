"""Packing: tokenized documents fill sequences of a fixed length by first-fit decreasing."""

from __future__ import annotations

import json
import os
import random
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.sources.tables import read_table

LENGTH = 2048
END = 1
# Documents are packed in random groups of about so many tokens.
GROUP_TOKENS = 4_000_000
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])
PIECES_DDL = ", ".join(f"{name} long" for name in PIECES.names)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes by id, and the special tokens, of a byte-level BPE file (tokenizers JSON).

    The file writes each byte as a character: printable ones as themselves, the others as the
    characters from 256 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}, special


class Bins:
    """Bins of one capacity, with a tournament tree over the room they have left.

    Each inner node holds the larger room of its two children, so the first bin with enough room
    is found on one way down.
    """

    def __init__(self, most: int, capacity: int) -> None:
        self.width = 1 << max(0, most - 1).bit_length()
        self.room = [capacity] * (2 * self.width)

    def put(self, length: int) -> int:
        """Place an item in the first bin with room for it; returns the bin."""
        room, node = self.room, 1
        while node < self.width:
            node *= 2
            if room[node] < length:
                node += 1
        found = node - self.width
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack(lengths: list[int], capacity: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of every document once.

    Documents are cut into full sequences; their ends go, longest first, to the first sequence
    with room. A sequence that stays under fifteen sixteenths full is cut into sequences whose
    lengths are powers of two, which need no padding.
    """
    sequences, ends = [], []
    for i, length in enumerate(lengths):
        whole = length - length % capacity
        sequences += [[(i, at, capacity)] for at in range(0, whole, capacity)]
        if length > whole:
            ends.append((length - whole, i, whole))
    ends.sort(key=lambda e: (-e[0], e[1]))
    bins, filled = Bins(len(ends), capacity), []
    for length, i, at in ends:
        found = bins.put(length)
        if found == len(filled):
            filled.append([])
        filled[found].append((i, at, length))
    for pieces in filled:
        total = sum(p[2] for p in pieces)
        if 16 * total >= 15 * capacity:
            sequences.append(pieces)
        else:
            sequences += _by_powers(pieces, total)
    return sequences


def _by_powers(pieces: list[tuple[int, int, int]], total: int) -> Iterator[list[tuple[int, int, int]]]:
    todo = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, sequence = total & 1 << bit, []
        while room:
            i, at, length = todo.pop()
            used = min(room, length)
            if used < length:
                todo.append((i, at + used, length - used))
            sequence.append((i, at, used))
            room -= used
        if sequence:
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize every text, append the end token and pack all tokens, one row per piece.

    ``tokenizer`` is the path of a byte-level BPE file, read on the driver only. Each task draws
    its groups at random from a pool of documents and packs them on their own, so a task holds two
    groups of tokens at most, besides the longest document. Texts with white space so long that the fast
    encoder gives up on them are encoded by the file's own library, which takes longer for the same tokens.

    NULL and empty texts are the end token alone. Rows that repeat a doc_id, and rows without one,
    are packed as documents of their own.
    """
    ranks, special = read_vocabulary(tokenizer)
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        draw, number = random.Random(5), TaskContext.get().partitionId() << 36
        pool: list[tuple[int | None, np.ndarray]] = []
        held = 0

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return np.array(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids, dtype=np.uint32)

        def packed(group: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in pack([len(ids) for _, ids in group]):
                offset = 0
                for i, start, length in sequence:
                    doc_id, ids = group[i]
                    rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), number, offset))
                    offset += length
                number += 1
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text), np.uint32(END)).astype("<u4")
                pool.append((doc_id, ids))
                held += len(ids)
                if held >= 2 * GROUP_TOKENS:
                    draw.shuffle(pool)
                    group = []
                    while held > GROUP_TOKENS:
                        group.append(pool.pop())
                        held -= len(group[-1][1])
                    yield packed(group)
        if pool:
            yield packed(pool)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(run, PIECES_DDL)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer)
