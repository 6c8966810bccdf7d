"""Near-duplicate documents, repeated lines and near-duplicate vectors against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from corpus import BLANKS, SCHEMA, frame, lower, rows, words

from connlens.llm import lines, minhash, vectors
from connlens.llm.components import components


def groups(ids, links):
    """The smallest id reachable from each id."""
    at = {i: i for i in ids}

    def find(i):
        while at[i] != i:
            i = at[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        at[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_paths_stars_and_rings(spark):
    rnd = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(300, 301), (301, 302), (302, 300), (5, 5)]
    edges = [(a, b) if rnd.random() < 0.5 else (b, a) for a, b in edges] * 2
    got = {r.node: r.component for r in components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()}
    linked = {x for e in edges if e[0] != e[1] for x in e}
    assert got == groups(linked, [e for e in edges if e[0] != e[1]])
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, k, percent):
    data = rows(n=90)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(frame(spark, data), words=k, percent=percent).collect()}
    sets = {}
    for i, text, *_ in data:
        w = words(lower(text or ""))
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    own = groups(sets, links)
    assert len(links) > 10
    assert got == {i: (len(x), own[i], own[i] == i) for i, x in sets.items()}


def test_texts_past_their_hub_are_linked(spark):
    """Copies that differ too much from the first one but not from each other still form groups."""
    rnd = random.Random(2)
    text = [f"w{i}" for i in range(200)]
    data = []
    for i in range(80):
        own = list(text)
        for at in rnd.sample(range(200), rnd.choice([1, 3, 5, 7])):
            own[at] = f"v{rnd.randrange(10**6)}"
        data.append((i, " ".join(own), None, None, 0, None, None))
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(frame(spark, data), words=3, percent=85).collect()}
    sets = {i: {tuple(t.split()[j : j + 3]) for j in range(198)} for i, t, *_ in data}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert got == groups(sets, links)


def test_near_duplicates_of_odd_tables(spark):
    odd = [(None, "a b c d e f", None, None, 0, None, None), (3, "a b c d e f", None, None, 0, None, None)]
    odd += [(2, "a b c d e f", None, None, 0, None, None)] * 2
    got = minhash.near_duplicates(frame(spark, odd)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(None, 2, None, True), (3, 2, 2, False), (2, 2, 2, True), (2, 2, 2, True)], key=repr)
    assert minhash.near_duplicates(frame(spark, []).select("doc_id", "text")).collect() == []


def test_repeated_lines_stay_in_the_last_document(spark):
    data = rows()
    data.append((None, data[0][1], None, None, 0, None, None))
    cleaned = lines.drop_repeated_lines(frame(spark, data), keep=("n_lines",))
    got = sorted([(r[0], r[1], r[2], r[3], r[4]) for r in cleaned.collect()], key=repr)
    held = defaultdict(set)
    key = lambda line: lower(line.strip(BLANKS))
    for i, text, *_ in data:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                held[key(line)].add(i)
    expected, dropped = [], 0
    for i, text, *_ in data:
        all_lines = (text or "").split("\n")
        goes = lambda x: i is not None and len(held.get(key(x), ())) >= 3 and max(held[key(x)]) != i
        left = [x for x in all_lines if not goes(x)]
        dropped += len(all_lines) - len(left)
        expected.append((i, text if len(left) == len(all_lines) else "\n".join(left), "clash" if i is not None else None, len(all_lines), len(all_lines) - len(left)))
    assert dropped > 30
    assert got == sorted(expected, key=repr)
    assert lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_are_compacted_by_level(spark):
    runs = lines.LineRuns(spark)
    for i in range(7):
        runs.add(spark.createDataFrame([(i, b"same"), (i, bytes([i]))], "id long, key binary"))
    assert [len(x) for x in runs.levels] == [1, 2]
    assert [tuple(r) for r in runs.repeated(3).collect()] == [(b"same", 6)]


def test_each_batch_adds_only_hashes_that_no_run_has(spark):
    rnd = random.Random(8)
    runs, held = lines.LineRuns(spark), defaultdict(set)
    for batch in range(5):
        # Ids fall from batch to batch, so the last document of a hash is often one of an earlier batch.
        new = {(100 - 10 * batch + rnd.randrange(10), bytes([rnd.randrange(40)])) for _ in range(25)}
        for i, key in new:
            held[key].add(i)
        runs.add(spark.createDataFrame(sorted(new), "id long, key binary"))
        assert sorted(r.key for r in runs.known().collect()) == sorted(held)
    for least in (1, 3, 4):
        expected = {(key, max(ids)) for key, ids in held.items() if len(ids) >= least}
        assert expected and {tuple(r) for r in runs.repeated(least).collect()} == expected


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    data = [(i, (centres[i % 30] + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.35])).tolist()) for i in range(400)]
    data += [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [1.0, None]), (405, data[3][1]), (406, data[3][1]), (407, [1.0, 2.0])]
    table = spark.createDataFrame([(*x, "clash") for x in data], "vec_id long, embedding array<double>, component_id string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(table).collect()}
    usable = [i for i, v in data if v and len(v) == 16 and np.isfinite(v).all() and any(v)]
    unit = np.array([dict(data)[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(usable[a], usable[b]) for a, b in zip(*np.nonzero(near)) if a < b]
    own, count = groups([i for i, _ in data], links), dict(zip(usable, near.sum(axis=1) - 1))
    assert len(links) > 300
    assert got == {i: (count.get(i, 0), own[i], own[i] == i) for i, _ in data}
    assert vectors.near_duplicate_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("shared, block", [(2.0, 1024), (0.0, 64)])
def test_pairs_are_found_in_dense_and_even_regions(spark, monkeypatch, shared, block):
    """All vectors have a part in common, so that unlinked ones have a cosine of 0.8, or none."""
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    own = unit(rng.standard_normal((5000, 64)))
    own[:300] = unit(own[300:600] + 0.4 * own[:300])
    data = own + shared * np.eye(64)[0]
    near = unit(data) @ unit(data).T >= 0.9
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table).collect()}
    assert near.sum() >= 5600
    assert got == dict(enumerate((near.sum(axis=1) - 1).tolist()))


def test_blocks_count_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)
    data = [(i, [1.0, i / 1000]) for i in range(50)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(49, 0)}


def test_line_keys_ignore_case_and_blanks_around():
    assert lines.line_key("\t Some LINE of text here ", 5) == hashlib.blake2b(b"some line of text here", digest_size=16).digest()
    assert lines.line_key("  short  ", 6) is None


def test_large_groups_of_vectors_are_dealt_by_pairs_of_blocks(spark):
    """With broadcasts off, the rows of a group still go to many tasks."""
    members = spark.range(10).selectExpr("id div 100 component", "id", "1L copies", "cast('12345678' as binary) vector")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = vectors._link_counts(members, 0.9)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(component#\d+L?, low#\d+, high#\d+", plan)


def test_rows_sharing_an_id_are_vectors_of_their_own(spark):
    data = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [0.0, 1.0])]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [(0, 0, 0, True), (1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
