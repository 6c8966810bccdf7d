"""Quality verdicts, toxicity scores and licence scans."""

import random
from collections import Counter

import pytest
from corpus import SCHEMA, frame, rows, words
from pyspark.sql import functions as F

from connlens.llm import divergence, licenses, toxicity


def test_quality_measures_match_plain_counts(spark):
    docs = frame(spark)
    judged = docs.select("doc_id", divergence.quality(F.col("text"), divergence.references(docs)).alias("j")).select("doc_id", "j.*")
    got = {r.doc_id: r for r in judged.collect()}
    for i, text, *_ in rows():
        text = text or ""
        w = words(text)
        lines = [x for x in text.split("\n") if words(x)]
        windows = Counter(tuple(w[j : j + 3]) for j in range(len(w) - 2))
        repeated = {j + k for j in range(len(w) - 2) if windows[tuple(w[j : j + 3])] > 1 for k in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_texts_unlike_their_language_are_rejected(spark):
    rnd = random.Random(1)
    nouns = [f"{a}{b}" for a in ("riv", "ston", "wint", "hous", "tal", "mor") for b in ("er", "e", "ing", "ly", "est", "al")]
    text = lambda: " ".join(rnd.choice(["the", "of", "and", *nouns, *nouns]) for _ in range(300))
    data = [(i, text(), "en", None, 0, None, None) for i in range(40)]
    data += [(100, text().upper().replace(" ", "!! "), "en", None, 0, None, None), (101, text().replace(" ", " $%| "), "en", None, 0, None, None)]
    docs = frame(spark, data)
    judged = docs.select("doc_id", divergence.quality(F.col("text"), divergence.references(docs))["kept"].alias("kept"))
    assert {r.doc_id for r in judged.collect() if not r.kept} == {100, 101}
    empty = spark.createDataFrame([], SCHEMA)
    assert divergence.references(empty).vocabulary.size == 0
    alone = docs.limit(1).select(divergence.quality(F.col("text"), divergence.references(empty))["kept"]).first()
    assert alone[0]


def test_rare_languages_are_not_judged_by_common_ones(spark):
    rnd = random.Random(2)
    text = lambda heads, n: " ".join(rnd.choice(heads) + rnd.choice(["er", "e", "ing", "ly", "est", "al"]) for _ in range(n))
    common = [text(["riv", "ston", "wint", "hous"], 600) for _ in range(20)]
    data = [(i, common[i % 20], "en", None, 0, None, None) for i in range(500)]
    data += [(1000 + i, text(["zub", "kvor", "plim", "dosk"], 600), "xx", None, 0, None, None) for i in range(4)]
    data += [(2000, text(["ghaf", "jelp", "quon", "vym"], 300), "yy", None, 0, None, None)]
    data += [(3000, text(["ghaf", "jelp", "quon", "vym"], 300), "en", None, 0, None, None)]
    docs = frame(spark, data)
    refs = divergence.references(docs)
    assert refs.languages == ["en", "xx"]
    judged = docs.select("doc_id", divergence.quality(F.col("text"), refs, lang=F.col("lang"))["kept"].alias("kept"))
    assert {r.doc_id for r in judged.collect() if not r.kept} == {3000}


def test_matches_depend_on_the_clause():
    grammar = toxicity.Grammar()
    assert grammar.score("You are an idiot.") >= 0.5
    assert grammar.score("He will kill you tomorrow.") >= 0.5
    assert grammar.score("They kill time. You wait.") < 0.5
    assert grammar.score("She is not an idiot.") < 0.5
    assert grammar.score("The article said the word idiot is old.") < 0.5
    assert grammar.score(None) == grammar.score("") < 0.5
    assert grammar.matches("stupid") == [("stupid", ("insult", False, False, False))]


def test_insults_aimed_at_nobody_weigh_what_labels_say():
    """All texts and labels are made up for the test."""
    grammar = toxicity.Grammar()
    assert grammar.score("Take out the trash.") < 0.5
    assert grammar.score("Put the trash here. Burn no trash. " * 20) < 0.5
    assert grammar.score("The paper said idiot. She is not a loser. He wrote moron. " * 20) < 0.5
    labelled = [(f"Such a moron {i}.", 1) for i in range(20)] + [(f"The clown {i} came. You clown.", 0) for i in range(20)]
    learned = toxicity.fit(labelled)
    assert learned.score("What a moron.") >= 0.5
    assert learned.score("Take out the trash.") < 0.5
    assert learned.score("You clown.") < 0.5
    assert learned.score("You are an idiot.") >= 0.5


def test_stems_are_learned_and_held_out(spark):
    """Made-up insults with one stem and changing endings are found in texts that were not learned from."""
    rnd = random.Random(3)
    neutral = [f"{a}{b}" for a in ("tal", "mor", "ven", "kil", "ros") for b in ("en", "ar", "o", "ist", "ung", "al")]
    docs, labels = [], []
    for i in range(600):
        text = [rnd.choice(neutral) for _ in range(40)]
        toxic = i % 4 == 0
        if toxic:
            text[rnd.randrange(40)] = "zworg" + rnd.choice(["en", "ar", "ist", "ung"])
        docs.append((i, " ".join(text), None, None, 0, None, None))
        labels.append((i, int(toxic)))
    table, marks = frame(spark, docs), spark.createDataFrame([*labels, (9999, None)], "doc_id long, toxic int")
    grammar = toxicity.fit_from_tables(table, marks)
    assert "zworg" in grammar.stems
    scored = table.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held"), toxicity.toxicity(F.col("text"), grammar).alias("score")).collect()
    held = [r for r in scored if r.held]
    assert 60 < len(held) < 180
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held)
    assert toxicity.fit_from_tables(table.limit(0), marks).stems == toxicity.Grammar().stems


def brute_dice(text, template, least):
    plain = lambda x: "".join(c if c.isalnum() else " " for c in x.lower()).split()
    pairs = lambda w: [tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))] if w else []
    a, b = pairs(plain(text)), pairs(plain(template))
    size = min(len(a), len(b))
    scores = [2 * sum((Counter(a[i : i + size]) & Counter(b)).values()) / (size + len(b)) for i in range(len(a) - size + 1)] if a else []
    return max([x for x in scores if x >= least], default=None)


def test_licenses_match_every_stretch(spark):
    mit = next(text for name, _, text in licenses.TEMPLATES if name == "MIT" and len(text) > 500)
    texts = [
        "Some words.\nReleased under the MIT License.\nMore words",
        "# " + mit.replace(", ", ",\n# ") + "\nint main",
        mit.replace("Software", "Program", 6),
        "Licensed under CC BY-NC 4.0.",
        "licensed under the terms of nothing",
        "under the",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)] + [(None, texts[3], "")], "doc_id long, text string, licenses string")
    found = licenses.find_licenses(docs).collect()
    for r in found:
        text = texts[3 if r.doc_id is None else r.doc_id] or ""
        best = max((d for *_, t in licenses.TEMPLATES if (d := brute_dice(text, t, 0.8))), default=None)
        assert max((x.dice for x in r.licenses), default=None) == best
    names = {r.doc_id: [x.license for x in r.licenses] for r in found}
    assert names == {0: ["MIT"], 1: ["MIT"], 2: ["MIT"], 3: ["CC-BY-NC-4.0"], 4: [], 5: [], 6: [], 7: [], None: ["CC-BY-NC-4.0"]}
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_notices_that_differ_in_a_word_get_their_own_license(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = [
        ("All rights reserved", "Copyright 2020 Some Name. All rights reserved."),
        ("GPL", gnu.format("program", "", "2")),
        ("LGPL", gnu.format("library", "Lesser", "2.1")),
        ("LGPL", gnu.format("program", "Lesser", "3")),
        ("AGPL", gnu.format("program", "Affero", "3")),
        ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("CC0-1.0", "Licensed under CC0 1.0."),
        ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
        ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
        *[(name, text) for name, _, text in licenses.TEMPLATES],
    ]
    docs = spark.createDataFrame([(i, f"Before it.\n{text}\nAfter it.") for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(notices)}


def test_references_do_not_depend_on_partitions(spark, monkeypatch):
    """All words are summed before the common ones are chosen, also where tasks pass counts on early."""
    rnd = random.Random(8)
    data = [(i, " ".join(f"w{min(rnd.randrange(1, 400), rnd.randrange(1, 400))}" for _ in range(200)), "en" if i % 3 else "de", None, 0, "", "") for i in range(150)]
    docs = frame(spark, data)
    one = divergence.references(docs.coalesce(1))
    monkeypatch.setattr(divergence, "HELD", 300)
    many = divergence.references(docs.repartition(40))
    assert one.languages == many.languages == ["de", "en"]
    assert (one.vocabulary == many.vocabulary).all() and (one.classes == many.classes).all()
    for (places, shares), (other_places, other_shares) in zip(one.words, many.words):
        assert (places == other_places).all() and (shares == other_shares).all()
    counted = Counter(w for _, text, lang, *_ in data if lang == "en" for w in text.split())
    common = [n for _, n in counted.most_common(divergence.COMMON)]
    assert sorted(one.words[1][1][:-1]) == pytest.approx(sorted(n / sum(counted.values()) for n in common))
