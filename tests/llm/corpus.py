"""Rows that the tests of corpus jobs share. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": ["ba", "ko", "ri", "mu", "te"], "bb": ["sch", "elt", "und", "ich", "gro"], "cc": ["ño", "que", "cia", "llo", "za"]}


def prose(seed: int, words: int, syllables: list[str] = SYLLABLES["aa"]) -> str:
    """Invented words of two to four syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words))


def lowered(text: str) -> str:
    """A-Z in lower case, all other characters as they are."""
    return "".join(c.lower() if c.isascii() else c for c in text)


def smallest_reachable(ids: set[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Each id's smallest id over links."""
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            if of[a] != low or of[b] != low:
                of[a] = of[b] = low
                changed = True
    return of
