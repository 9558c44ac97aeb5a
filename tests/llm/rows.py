"""Small documents for the corpus operators, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, line string, word string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(words))


def documents(seed: int = 3) -> list[tuple]:
    """Invented texts with copies, near copies, shared lines, nulls and odd white space. The last
    three columns only have names that an operator might want to use itself."""
    rng = random.Random(seed)
    shared = [sentence(rng, 14) for _ in range(3)]
    texts: list[str | None] = [None, "", " \t\n", "one", "x\x1cy\xa0z", "A b a B\u2028c", "\n\n", "É é 🙂 #", "a<|endoftext|> b"]
    for n in range(60):
        lines = [sentence(rng, rng.randint(3, 25)) for _ in range(rng.randint(1, 8))]
        if n % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice([" {}\t", "{}", "{}\r"]).format(shared[n % 3]).upper().replace("É", "é").replace("Ñ", "ñ"))
        texts.append("\n".join(lines))
    texts += [texts[10], texts[10], texts[20] + " end", "spam spam spam " * 40, "### $$ " * 60]
    texts.append(" ".join(sentence(rng, 1) for _ in range(30_000)))
    return [(n * 7 % 1000, t, ["en", "de", None][n % 3], "src0", len(t or ""), None, "line", "word") for n, t in enumerate(texts)]
