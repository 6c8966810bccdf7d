"""Document quality by how far a text's histograms diverge from its language.

Each language has two reference histograms, taken over the whole corpus: character classes,
and its most common words against all others. A text is compared with every reference by
Jensen-Shannon distance and judged by the nearest one. Short texts scatter, so each histogram
is used only from a minimum length on. Texts in a language too rare for a reference have nothing
to be compared with, so no distance counts against them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.streaming.storage import stored
from connlens.llm.words import mix, shingle_hashes, slices, text_bytes, word_hashes

LOWER, UPPER, DIGIT, BLANK, FEED, MARK, SYMBOL, BEYOND, INNER = range(9)

#: Character class of each byte; INNER are the later bytes of characters beyond ASCII.
CLASSES = np.full(256, MARK, np.uint8)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58] = LOWER, UPPER, DIGIT
CLASSES[[9, 11, 12, 13, 32]], CLASSES[10] = BLANK, FEED
CLASSES[list(b"#*$%&|<>")] = SYMBOL
CLASSES[128:192], CLASSES[192:] = INNER, BEYOND

#: Common words in a language's reference.
COMMON = 32

#: Word counts that a task holds before it passes them on.
HELD = 1 << 20

#: Words from which on a language has a reference, whatever else the corpus holds.
LEAST_WORDS = 2000


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict: distances run from 0 (equal) to 1 (nothing in common)."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.3
    class_min_chars: int = 200
    max_word_distance: float = 0.32
    word_min_words: int = 200


@dataclass
class References:
    """Per language: shares of the character classes, and of its common words and all others."""

    languages: list[str]
    classes: np.ndarray
    vocabulary: np.ndarray
    words: list[tuple[np.ndarray, np.ndarray]]


def _class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    kinds = CLASSES[data]
    return np.array([np.bincount(kinds[a:b], minlength=9) for a, b in zip(offsets[:-1], offsets[1:])]).reshape(-1, 9)


def references(docs: DataFrame, *, lang_column: str = "lang", text_column: str = "text") -> References:
    """Reference histograms over all texts with a language.

    Every language of ``LEAST_WORDS`` words or more has one. Every task counts its words and
    passes all counts on, so the references don't depend on how rows are partitioned.
    """

    def rows(lang: str | None, kind: str, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = [pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.repeat(kind, len(n)), pa.array(keys), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "kind", "key", "n"])

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in held]), len(keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        classes_of: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(9, np.int64))
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words, bounds = word_hashes(data, offsets)
                classes = _class_counts(data, offsets)
                of_lang = defaultdict(list)
                for i, lang in enumerate(part.column("lang").to_pylist()):
                    of_lang[lang].append(i)
                for lang, at in of_lang.items():
                    classes_of[lang] += classes[at].sum(axis=0)
                    counts[lang].append(np.unique(np.concatenate([words[bounds[i] : bounds[i + 1]] for i in at]), return_counts=True))
                if sum(len(k) for own in counts.values() for k, _ in own) > HELD:
                    counts = defaultdict(list, {lang: [summed(own)] for lang, own in counts.items()})
                    if sum(len(own[0][0]) for own in counts.values()) > HELD // 2:
                        for lang, own in counts.items():
                            yield rows(lang, "word", own[0][0].view(np.int64), own[0][1])
                        counts = defaultdict(list)
        for lang, own in counts.items():
            keys, n = summed(own)
            yield rows(lang, "word", keys.view(np.int64), n)
        for lang, own in classes_of.items():
            yield rows(lang, "class", np.arange(INNER, dtype=np.int64), own[:INNER])

    texts = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
    sums = texts.mapInArrow(count, "lang string, kind string, key long, n long").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    sums = stored(sums, "histograms")
    totals = sums.where("kind = 'word'").groupBy("lang").agg(F.lit("words").alias("kind"), F.lit(0).cast("long").alias("key"), F.sum("n").alias("n"))
    sums = sums.unionByName(totals)
    by_count = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key")
    few = sums.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= COMMON)
    large = few.where((F.col("kind") == "words") & (F.col("n") >= LEAST_WORDS)).select("lang")
    found = defaultdict(lambda: defaultdict(dict))
    for r in few.join(large, "lang", "left_semi").orderBy("lang", "kind", "key").collect():
        found[r["lang"]][r["kind"]][r["key"]] = r["n"]
    classes, words = [], []
    for own in found.values():
        classes.append(np.array([own["class"].get(k, 0) for k in range(INNER)], float))
        keys = np.array(list(own["word"]), np.int64).view(np.uint64)
        n = np.array(list(own["word"].values()), float)
        words.append((keys, np.append(n, own["words"][0] - n.sum()) / own["words"][0]))
    vocabulary = np.unique(np.concatenate([k for k, _ in words])) if words else np.zeros(0, np.uint64)
    places = [(np.searchsorted(vocabulary, keys), shares) for keys, shares in words]
    shares = np.array([x / x.sum() for x in classes]).reshape(-1, INNER)
    return References(list(found), shares, vocabulary, places)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``p`` to ``q``."""
    m = (p + q) / 2

    def relative(x):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / m), 0).sum(axis=1)

    return np.sqrt(np.clip((relative(p) + relative(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that stand in a three-word window found more than once in it."""
    windows, first = shingle_hashes(words, bounds, 3)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(first))
    keys = mix(windows + text * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(words) + 3, bool)
    if len(again):
        at = np.minimum(np.searchsorted(again, keys), len(again) - 1)
        hit = np.flatnonzero(again[at] == keys)
        start = hit - first[text[hit].astype(np.int64)] + bounds[text[hit].astype(np.int64)]
        for j in range(3):
            covered[start + j] = True
    sums = np.concatenate([[0], np.cumsum(covered)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "class_distance": pa.float64(),
    "word_distance": pa.float64(),
    "kept": pa.bool_(),
}


def _judge(part: pa.RecordBatch, refs: References, rules: Rules) -> pa.StructArray:
    data, offsets = text_bytes(part.column("text"))
    words, bounds = word_hashes(data, offsets, lower=False)
    n_words = np.diff(bounds)
    classes = _class_counts(data, offsets)
    repeated = _repeated_words(words, bounds)
    dup_lines = np.array([_repeated_lines(data[a:b].tobytes()) if n[FEED] else 0 for a, b, n in zip(offsets[:-1], offsets[1:], classes)], np.int64)
    failed = (n_words < rules.min_words) | (100 * repeated > rules.max_repeated_percent * n_words)

    by_class, by_word = np.zeros(len(n_words)), np.zeros(len(n_words))
    if len(refs.vocabulary):
        chars = classes[:, :INNER].sum(axis=1)
        shares = classes[:, :INNER] / np.maximum(chars, 1)[:, None]
        to_class = np.array([js_distance(shares, x) for x in refs.classes])
        folded, _ = word_hashes(data, offsets)
        at = np.minimum(np.searchsorted(refs.vocabulary, folded), len(refs.vocabulary) - 1)
        hit = np.flatnonzero(refs.vocabulary[at] == folded)
        text = np.searchsorted(bounds, hit, side="right") - 1
        to_word = []
        for places, share in refs.words:
            column = np.full(len(refs.vocabulary), len(places))
            column[places] = np.arange(len(places))
            own = np.bincount(text * len(share) + column[at[hit]], minlength=len(n_words) * len(share)).reshape(-1, len(share))
            own[:, -1] = n_words - own[:, :-1].sum(axis=1)
            to_word.append(js_distance(own / np.maximum(n_words, 1)[:, None], share))
        known = np.array([x is None or x in refs.languages for x in part.column("lang").to_pylist()], bool)
        by_class = np.where(known & (chars >= rules.class_min_chars), to_class.min(axis=0), 0)
        by_word = np.where(known & (n_words >= rules.word_min_words), np.min(to_word, axis=0), 0)
    kept = ~failed & (by_class <= rules.max_class_distance) & (by_word <= rules.max_word_distance)
    word_chars = classes.sum(axis=1) - classes[:, [BLANK, FEED, INNER]].sum(axis=1)
    values = [n_words, word_chars, classes[:, SYMBOL], dup_lines, repeated, failed, by_class, by_word, kept]
    return pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(values, FIELDS.values())], list(FIELDS))


def quality(text: Column, refs: References, rules: Rules = Rules(), *, lang: Column | None = None) -> Column:
    """A struct of measures and verdict per text; see ``FIELDS``.

    ``kept`` is false for texts of fewer than ``min_words`` words or mostly repeated word
    windows (``base_failed``) and for those too far from every language; a distance is 0 where
    the text is too short for it or its language has no reference. Texts whose ``lang`` is null
    or not given are compared with all references. A null text reads as empty.
    """
    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}

    @F.arrow_udf(f"struct<{', '.join(f'{k}: {names[v]}' for k, v in FIELDS.items())}>")
    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, langs], ["text", "lang"])
        parts = [_judge(part, refs, rules) for part in slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(FIELDS.items())))

    return judge(text.cast("string"), (F.lit(None) if lang is None else lang).cast("string"))
