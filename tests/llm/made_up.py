"""Documents made up for the tests, with every odd case an operator has to bear."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, keep string, words string"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts(seed: int = 7, n: int = 60) -> dict[int, str | None]:
    """Invented words with copies, near copies, shared passages and odd white space."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéñ漢ABC'") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage = " ".join(prose(40))
    found: dict[int, str | None] = {}
    for k in range(n):
        kind, earlier = rng.random(), [t for t in found.values() if t]
        if kind < 0.15 and earlier:
            found[3 * k] = rng.choice(earlier)
        elif kind < 0.4 and earlier:
            copy = rng.choice(earlier).split(" ")
            for _ in range(rng.randint(1, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            found[3 * k] = " ".join(copy)
        else:
            text = prose(rng.choice([1, 3, 5, 12, 13, 14, 80, 200]))
            found[3 * k] = rng.choice([" ", "\n", "  \t", " \r\n"]).join([" ".join(text[:9]), " ".join(text[9:])])
            if rng.random() < 0.3:
                found[3 * k] += " " + passage + rng.choice(["\n", " ", ""])
    found |= {1000: None, 1001: "", 1002: " \t\n", 1003: "a" * 400, 1004: "a" * 700 + "b", 1005: "x y " * 3000, 1006: "x y " * 2000}
    return found


def documents(spark: SparkSession, found: dict[int, str | None] | None = None) -> DataFrame:
    """A table of them with columns whose names the operators use themselves, some null."""
    found = texts() if found is None else found
    rows = [(k, t, [None, "en", "fr"][k % 3 if k > 900 else k % 2 + 1], [None, "b", "a", "É", "zz"][k % 5], None, "own", k, None, "w")
            for k, t in found.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


class Groups:
    """Joined items, each group by its smallest member."""

    def __init__(self, items):
        self.above = {x: x for x in items}

    def of(self, x):
        while self.above[x] != x:
            x = self.above[x]
        return x

    def join(self, a, b) -> None:
        a, b = sorted((self.of(a), self.of(b)))
        self.above[b] = a
