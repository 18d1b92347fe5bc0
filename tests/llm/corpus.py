"""Small invented corpora for the tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, row_key string"


def rows(texts: dict[int, str | None] | list[tuple[int, str | None]]) -> list[tuple]:
    """Documents with two extra columns whose names the operators use themselves."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return [(i, t, "en", None, len(t or ""), "extra", None) for i, t in pairs]


def prose(seed: int, n: int, words: int = 400) -> list[str]:
    random.seed(seed)
    return [f"w{random.randrange(words)}" for _ in range(n)]


def mixed_corpus(seed: int = 1, n: int = 120) -> dict[int, str | None]:
    """Prose, exact copies, edited copies, shared passages, empty, blank, short, long and null texts."""
    random.seed(seed)
    texts: dict[int, str | None] = {}
    passage = " ".join(prose(99, 60))
    base = prose(7, 200)
    for i in range(n):
        kind = i % 6
        if kind < 2:
            words = prose(seed * 1000 + i, random.randrange(3, 150))
        elif kind == 2:
            words = list(base)
            for _ in range(random.randrange(0, 12)):
                words[random.randrange(len(words))] = f"edit{random.randrange(1000)}"
        elif kind == 3:
            words = prose(i, 40) + passage.split() + prose(i + 1, 40)
        elif kind == 4:
            words = prose(5, 30)
        else:
            words = prose(i // 12, 25)
        texts[i * 3 % 1000] = random.choice([" ", "  ", "\n"]).join(words)
    texts |= {1001: None, 1002: "", 1003: " \t\n", 1004: "One Two", 1005: "one two", 1006: "a b c d e f",
              1007: " ".join(prose(3, 20_000)), 1008: "x" * 100_000, 1009: "tick " * 50}
    return texts
