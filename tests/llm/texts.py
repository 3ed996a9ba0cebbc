"""Small documents made up for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, cell string"


def documents(seed: int = 1, count: int = 120) -> list[tuple]:
    """Rows with extra columns whose names clash with those that operators add or use."""
    rnd = random.Random(seed)
    words = ["the", "of", "Élan", "naïve", "x-ray", "12", "再見", *(f"w{i}" for i in range(400))]

    def prose(n: int) -> str:
        return "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\n", ". "]) for _ in range(n))
    shared = [prose(n) for n in (40, 60, 90)]
    texts = [prose(rnd.randint(1, 120)) + rnd.choice(["", *shared]) + prose(rnd.randint(0, 60)) for _ in range(count)]
    texts += texts[:20] + [re.sub(r"w7\b", "changed", t) for t in texts[20:50]]
    texts += [None, "", " \n\t", "one", "ab " * 300, "x" * 5000, prose(20_000), "A B c d E f", "a b C D e F"]
    return [(i * 7 % 1009, t, f"s{i % 3}" if i % 10 else None, "clash", "clash") for i, t in enumerate(texts)]
