"""Small odd tables made up for the tests: NULLs, blanks, ties, repeated rows and clashing columns."""

from __future__ import annotations

import random

WORDS = "the of and to in is that for it was on are as with his they at be this from have or by one had".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "ing", "ed", str(draw.randrange(50))]) for _ in range(words))


def edited(text: str, *places: int) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = f"changed{place}"
    return " ".join(words)


def odd_texts() -> list[tuple[int | None, str | None, str | None]]:
    """Rows of (doc_id, text, source)."""
    base, long = prose(1, 120), prose(2, 4000)
    return [
        (1, base, "b"), (2, base, "a"), (3, edited(base, 60), "a"), (4, edited(base, 10, 40, 70, 100), None),
        (5, None, "a"), (6, "", "b"), (7, " \n\t ", None), (8, "one", "ä"), (9, "One", "a"), (10, "two words", "b"),
        (11, long, "a"), (12, prose(3, 60) + "\n" + base[:400] + "\n" + prose(4, 60), "b"), (13, "naïve ünïcode " * 30, "a"),
        (14, "a" * 500, "a"), (15, base.replace(" ", "\n"), "b"), (16, base.upper(), "b"),
        (17, prose(5, 80), "a"), (17, prose(5, 80), "a"), (None, prose(6, 30), "b"), (None, None, None),
    ]


def documents(spark, rows=None, clash: bool = True):
    """The rows as a table, with columns named like those that the operators add."""
    schema = "doc_id long, text string, source string"
    rows = odd_texts() if rows is None else rows
    if clash:
        rows = [(*row, "x", 7, True) for row in rows]
        schema += ", component_id string, size int, kept boolean"
    return spark.createDataFrame(rows, schema)
