"""Web archives, resharding, packing and the whole pipeline."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from corpus import SCHEMA, frame, rows
from pyspark.sql import functions as F

from connlens.llm import packing, resharding, warc


def test_archive_restores_every_page(spark, workdir):
    long_page = "<p>" + "größer & länger " * 9000 + "</p>"
    data = [(1, "http://a/1", "<html>a</html>"), (2, None, "<html>a</html>"), (3, "http://a\r\n/3", None), (4, "u", ""), (5, "u", long_page)]
    data += [(6, "u", long_page), (7, "u", "0\r\n\r\nWARC/1.1\r\n\r\n"), (8, "u", long_page[:-1]), (-9, "u", "x"), (8, "u", long_page[:-1])]
    pages = spark.createDataFrame([(*x, "clash") for x in data], "page_id long, url string, html string, digest string")
    warc.write_archive(pages, f"{workdir}/a")
    got = Counter(tuple(r) for r in warc.archive_index(spark, f"{workdir}/a").collect())
    same = defaultdict(list)
    for i, _, html in data:
        same[html or ""].append(i)
    expected = Counter()
    for i, _, html in data:
        body, last = (html or "").encode(), max(same[html or ""])
        kind = ("response", None) if i == last else ("revisit", last)
        expected[i, len(body), warc.payload_digest(body), *kind] += 1
    assert got == expected
    whole = {bytes(r.payload) for r in warc.read_pages(spark, f"{workdir}/a").collect() if r.problem is None}
    assert whole == {x.encode() for x in same}
    warc.write_archive(pages.limit(0), f"{workdir}/b")
    assert warc.archive_index(spark, f"{workdir}/b").collect() == []


def test_small_payloads_are_not_revisited(spark, workdir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{workdir}/a", revisit_from=3)
    assert {r.page_id: r.refers_to for r in warc.archive_index(spark, f"{workdir}/a").collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_chunks_round_trip_and_report_damage():
    body = bytes(range(256)) * 50
    assert warc.from_chunks(warc.to_chunks(body, 1000)) == body
    with pytest.raises(ValueError):
        warc.from_chunks(warc.to_chunks(body)[:3000])


def test_flow_moves_the_fewest_bytes():
    rnd = random.Random(2)
    for _ in range(60):
        supply = [rnd.randint(0, 3) for _ in range(3)]
        capacity = [rnd.randint(0, 4) for _ in range(3)]
        cost = [[rnd.randint(0, 5) for _ in range(3)] for _ in range(3)]
        if sum(supply) > sum(capacity):
            with pytest.raises(ValueError):
                resharding.cheapest_flow(supply, capacity)
            continue
        flow = resharding.cheapest_flow(supply, capacity, lambda i, j: cost[i][j])
        assert [sum(x) for x in flow] == supply and all(sum(f[j] for f in flow) <= capacity[j] for j in range(3))
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        fits = (p for p in product(range(3), repeat=len(units)) if all(p.count(j) <= capacity[j] for j in range(3)))
        best = min(sum(cost[i][j] for i, j in zip(units, p)) for p in fits) if len(units) <= 7 else None
        if best is not None:
            assert sum(cost[i][j] * flow[i][j] for i in range(3) for j in range(3)) == best


def test_shards_become_equal(spark, workdir):
    data = [(i, "x" * (i % 50) if i % 9 else None, None, None, 0, None, None) for i in range(2000)] + [(5, "again", None, None, 0, None, None)] * 3
    docs = frame(spark, data).withColumn("old_shard", F.when(F.col("doc_id") % 3 > 0, F.lit(0)).otherwise(F.col("doc_id") % 5))
    out = resharding.reshard(docs, f"{workdir}/s", old_shard="old_shard", shards=4).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((x[0], x[1]) for x in data)
    shards = defaultdict(list)
    for r in out:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in x) for x in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 500
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in shards.values())
    stay = sum(r.size for r in out if r.shard == r.old_shard)
    before = Counter()
    for r in out:
        before[r.old_shard] += r.size
    assert stay >= sum(min(before[j], sum(before.values()) // 4) for j in range(4)) - 500
    assert resharding.reshard(docs.limit(0), f"{workdir}/t", old_shard="old_shard", shards=4).collect() == []


def test_short_pieces_open_the_cheapest_length():
    """Many short pieces fill the longest sequences, which cost least for each position."""
    number, offset, size = packing.best_fit([200] * 5000 + [3] * 40)
    assert sum(n == 16384 for n in size) == 61 and len(size) <= 65
    smaller = [3] * 5 + [7, 7, 20]
    for item, lengths in [(4, (16, 64)), (20, (32, 64)), (1, (8, 16, 128))]:
        rates = {}
        for length in lengths:
            room = length - item
            for piece in reversed(smaller):
                room -= piece if piece <= room else 0
            if length >= item:
                rates[length] = packing.sequence_cost(length) / (length - room)
        assert packing._cheapest(item, smaller, lengths, packing.sequence_cost) == min(rates, key=rates.get)


def test_best_fit_fills_and_shrinks_sequences():
    rnd = random.Random(8)
    for _ in range(50):
        items = [rnd.randint(1, 64) for _ in range(rnd.randint(0, 80))]
        number, offset, size = packing.best_fit(items, (16, 32, 64), lambda n: n + 2)
        used = defaultdict(list)
        for n, at, item in zip(number, offset, items):
            used[n].append((at, item))
        for n, parts in used.items():
            parts.sort()
            ends = [at + item for at, item in parts]
            assert [at for at, _ in parts] == [0, *ends[:-1]]
            assert size[n] == min(x for x in (16, 32, 64) if x >= ends[-1])
        assert len(used) == len(size)


def test_every_piece_has_a_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_LENGTH", 40_000)
    placed = packing.pack(frame(spark), packing.byte_length(F.col("text"))).collect()
    pieces = defaultdict(list)
    for r in placed:
        pieces[r.doc_id].append((r.start, r.length))
        assert r.offset + r.length <= r.sequence_length
    for i, text, *_ in rows():
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode()) + 1
    assert packing.pack(spark.createDataFrame([], SCHEMA), packing.byte_length(F.col("text"))).collect() == []
