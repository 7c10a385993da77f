"""Small corpora that the tests build, with odd rows among them."""

import random
import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_corpus(seed: int = 3) -> list[tuple]:
    """Copies, near copies, nulls, empty, blank and very long texts, ties and repeated rows."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    texts = [*base, *base[:10], *(t.replace(" ", "\n ") for t in base[5:15]), None, None, "", " \t\n", "one", "ONE", "one two", "Ünïcode 文字 text"]
    for t in base[20:40]:
        words = t.split()
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(changed))
    texts.append(prose(rng, 40_000))
    texts.append(texts[-1] + " end")
    rows = [(i * 3, t, "en", rng.choice(["a", "b", "", None, "é"]), 0) for i, t in enumerate(texts)]
    return [*rows, *rows[:4]]
