"""Made-up documents for the corpus tests: copies, near copies, shared lines and odd rows."""

import random
import re

BLANKS = " \t\n\r\x0b\x0c"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, component_id string"


def lower(text):
    """A-Z as a-z, nothing else changed."""
    return text.translate({c: c + 32 for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows(seed=1, n=60):
    rnd = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("tal", "mor", "Ven", "ki", "süd") for b in ("en", "ar", "o", "ists", "", "ung")]
    shared = ["This passage stands in many documents of the set", "  Another SHARED line of some length\t", "short"]
    base = [[rnd.choice(vocabulary) for _ in range(rnd.randint(3, 160))] for _ in range(n // 3)]
    texts = []
    for i in range(n):
        own = list(base[i % len(base)])
        for _ in range(rnd.choice([0, 0, 1, 2, 6])):
            own[rnd.randrange(len(own))] = rnd.choice(vocabulary)
        lines = [" ".join(own[k : k + 25]) for k in range(0, len(own), 25)] + rnd.sample(shared, rnd.randint(0, 3))
        texts.append("\n".join(lines))
    texts += [None, "", " \t\n ", "one", "ONE", "two words", "\n\n", texts[0], "x " * 3000, "y" * 50_000]
    out = [(i, t, rnd.choice(["en", "de", None]), None if i % 7 else "s", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return out


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
