"""Licence notices and texts inside documents, by Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case runs of letters and digits. A template is
compared with every stretch of a text that has as many word bigrams as the template, or with
the whole text if that has fewer. Two lists of m and n bigrams can reach a coefficient t only
if n is at least m * t / (2 - t), so templates much longer than a text are not compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.llm.license_templates import TEMPLATES
from connlens.llm.words import shingle_hashes, slices, text_bytes, word_hashes

_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[48:58], _PLAIN[97:123], _PLAIN[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_PLAIN[65:91] = np.arange(97, 123)


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word bigram, and each text's first one; a single word counts as one."""
    data, offsets = text_bytes(texts)
    return shingle_hashes(*word_hashes(_PLAIN[data], offsets, lower=False), 2)


class Templates:
    """The templates' bigrams, found together in one lookup."""

    def __init__(self, templates: Sequence[tuple[str, str, str]], least: float):
        self.names = [(name, terms) for name, terms, _ in templates]
        self.least = least
        hashes, first = _bigrams(pa.array([text for *_, text in templates], pa.string()))
        self.known = np.unique(hashes)
        places = np.searchsorted(self.known, hashes)
        self.counts = [Counter(places[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
        self.sizes = np.diff(first)
        self.holds = np.zeros((len(templates), len(self.known)), bool)
        for i, count in enumerate(self.counts):
            self.holds[i, list(count)] = True

    def find(self, place: np.ndarray, at: np.ndarray, n: int) -> list[tuple[float, int, int, int]]:
        """``(coefficient, start, length, template)`` of the best stretches of one text that do not overlap.

        ``place`` are the known bigrams of a text of ``n`` bigrams, which stand at ``at``.
        """
        found = []
        for i, size in enumerate(self.sizes):
            length = min(int(size), n)
            need = math.ceil(self.least * (length + size) / 2 - 1e-9)
            if need > length:
                continue
            own = self.holds[i, place]
            own_at, own_place = at[own], place[own]
            if len(own_at) < need:
                continue
            dense = np.flatnonzero(own_at[need - 1 :] - own_at[: len(own_at) - need + 1] < length)
            for k in dense:
                start = min(int(own_at[k]), n - length)
                inside = own_place[np.searchsorted(own_at, start) : np.searchsorted(own_at, start + length)]
                both = sum((Counter(inside.tolist()) & self.counts[i]).values())
                if both >= need:
                    found.append((2 * both / (length + int(size)), start, length, i))
        kept: list[tuple[float, int, int, int]] = []
        for x in sorted(found, key=lambda x: (-x[0], -x[2], x[1], x[3])):
            if all(x[1] + x[2] <= y[1] or y[1] + y[2] <= x[1] for y in kept):
                kept.append(x)
        return sorted(kept, key=lambda x: x[1])


def find_licenses(
    docs: DataFrame,
    *,
    least: float = 0.8,
    templates: Sequence[tuple[str, str, str]] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(<id_column>, licenses)`` per row of ``docs``.

    ``licenses`` lists the notices found in the whole text, in order: licence, terms, Dice
    coefficient (``least`` or more), and the first word and number of words of the stretch. Of
    overlapping stretches the most similar stays. Null and empty texts have none; repeated rows
    and null ids give a row each; other columns are not read.
    """
    found_type = pa.struct(
        [("license", pa.string()), ("terms", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, least)
        fewest = min((math.ceil(least * x / (2 - least) - 1e-9) for x in known.sizes), default=1)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = _bigrams(part.column("text"))
                place = np.minimum(np.searchsorted(known.known, hashes), max(0, len(known.known) - 1))
                hit = np.flatnonzero(known.known[place] == hashes) if len(known.known) else np.zeros(0, int)
                bounds = np.searchsorted(hit, first)
                out: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(np.diff(bounds) >= fewest):
                    own = hit[bounds[i] : bounds[i + 1]]
                    for dice, start, length, k in known.find(place[own], own - first[i], int(first[i + 1] - first[i])):
                        name, terms = known.names[k]
                        out[i].append({"license": name, "terms": terms, "dice": dice, "first_word": start, "n_words": length + 1})
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(out, pa.list_(found_type))], ["id", "licenses"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    fields = "license: string, terms: string, dice: double, first_word: long, n_words: long"
    return rows.mapInArrow(scan, f"id {kind}, licenses array<struct<{fields}>>").withColumnRenamed("id", id_column)
