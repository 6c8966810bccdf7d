"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from corpus import frame, lower, rows

from connlens.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, times):
    near = {a: [b for b in words if one_apart(a, b)] for a in words}
    form = {a: min(x, key=lambda b: (-words[b], b), default=None) for a, x in near.items()}
    form = {a: b if b and words[b] >= times * words[a] else None for a, b in form.items()}

    def root(a):
        while form[a]:
            a = form[a]
        return a

    return {(a, form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()}


def test_variants_match_all_pairs(spark):
    """Words of few letters, with runs of equal ones, so that many edits lead to the same word."""
    rnd = random.Random(3)
    words = {"".join(rnd.choice("abé𝔘") for _ in range(rnd.randint(1, 6))): 10 ** rnd.randint(0, 6) for _ in range(500)}
    words |= {"a": 1, "aa": 10, "aaa": 100, "aaaa": 1000, "aaaaa": 10**4, "": 5}
    data = spark.createDataFrame([*words.items(), (None, 7)], "word string, n long")
    got = spelling.spelling_variants(data, times=10).collect()
    assert {tuple(r) for r in got} == expected(words, 10) and len(got) == len(words)
    assert spelling.spelling_variants(data.limit(0)).collect() == []


def test_words_are_counted_as_changed(spark):
    data = rows(n=30) + [(5, "Straße STRASSE Ünï-ünï x2y", None, None, 0, "", "")]
    counted = Counter()
    change = spelling.drop_a_letter(3)
    for key, text, *_ in data:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            chance = zlib.crc32(f"{key}:{word}".encode())
            changed = word if chance % 3 else word[: chance % len(word)] + word[chance % len(word) + 1 :]
            assert change(key, word) == changed
            counted[changed] += 1
    got = {r.word: r.n for r in spelling.count_words(frame(spark, data), min_chars=4, change=change).collect()}
    assert got == {w: n for w, n in counted.items() if len(w) >= 4}
