"""Plain-Python versions of what the corpus operators compute, and rows for them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text: str) -> str:
    return text.translate({i: i + 32 for i in range(65, 91)})


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def near_groups(texts: dict[int, str | None], percent: int = 80) -> dict[int, int]:
    """Smallest id that links of ``percent`` common shingles lead to, for each id."""
    sets, index, root = {k: shingles(t) for k, t in texts.items()}, defaultdict(list), {k: k for k in texts}

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for k in sorted(sets):
        for other, common in Counter(o for s in sets[k] for o in index[s]).items():
            if 100 * common >= percent * (len(sets[k]) + len(sets[other]) - common):
                a, b = sorted((top(k), top(other)))
                root[b] = a
        for s in sets[k]:
            index[s].append(k)
    return {k: top(k) for k in texts}


# Texts made up for the tests: nulls, empty ones, repeated rows and odd characters.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A b\tc", "É é É", "x\x0b\x0cy", "same line\nSAME LINE \nother", "same line\nSAME LINE \nother", "😀   ▁ end", "w" * 5000, "one two three four five six seven eight " * 40]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, _row int"


def odd_rows() -> list[tuple]:
    rows = [(i, t, "en", "s1" if i % 3 else None, len(t or ""), i, None) for i, t in enumerate(ODD_TEXTS)]
    return rows + rows[-3:] + [(None, "no id here", None, "s1", 10, 0, 0)]
