"""Spelling variants of words, found through sorted rotations.

Every word gets an end mark and is rotated in all ways. Two words that differ in one letter have
rotations that are equal but for the last letter, and a word with one letter more has a rotation
that is another word's whole rotation and that letter. So all rotations are sorted by what stands
before the edited letter, and each run of equal prefixes holds the words that are one edit apart
there. A run has at most one word per letter, and only counts and best neighbours leave it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connlens.streaming.storage import stored

#: Runs of letters: ASCII and Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Distinct words that a task holds before it passes their counts on.
HELD = 1 << 18

_END = "\x00"
_LOWER = {c: c + 32 for c in range(65, 91)}


def drop_a_letter(one_in: int) -> Callable[[object, str], str]:
    """A rule that misspells one in ``one_in`` words of a document, always alike: a letter goes missing."""

    def change(key: object, word: str) -> str:
        chance = zlib.crc32(f"{key}:{word}".encode())
        if chance % one_in:
            return word
        at = chance % len(word)
        return word[:at] + word[at + 1 :]

    return change


def count_words(docs: DataFrame, *, min_chars: int, change: Callable[[object, str], str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(word, n)``: occurrences of each word of ``min_chars`` or more letters; A-Z count as a-z.

    ``change`` gets a row's id and a word, and returns what the word is counted as. Null and
    empty texts have no words; rows that share an id all count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = Counter(re.findall(LETTERS, (text.as_py() or "").translate(_LOWER)))
                for word, n in own.items():
                    word = change(key, word) if change else word
                    if len(word) >= min_chars:
                        total[word] += n
                if len(total) >= HELD:
                    yield passed_on()
        yield passed_on()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``(prefix, edited, first, word, n)``: each word once per edit that can reach another word.

    With ``edited``, the rotation's last letter is cut off as the edited one; ``first`` says that
    this letter differs from the one before it, so that of several letters that can go missing
    with the same result one counts. Without ``edited``, the rotation is whole.
    """
    size = F.char_length("word")
    turned = lambda i, skip: F.concat(F.substr("word", i + 1 + skip), F.lit(_END), F.substr("word", F.lit(1), i))
    letter = lambda i: F.substr("word", i, F.lit(1))
    cut = F.transform(
        F.filter(F.sequence(F.lit(0), size), lambda i: i > 0),
        lambda i: F.struct(turned(i - 1, F.lit(1)).alias("prefix"), F.lit(True).alias("edited"), ((i == 1) | (letter(i) != letter(i - 1))).alias("first")),
    )
    whole = F.transform(
        F.sequence(F.lit(0), size), lambda i: F.struct(turned(i, F.lit(0)).alias("prefix"), F.lit(False).alias("edited"), F.lit(False).alias("first"))
    )
    return words.select("word", "n", F.inline(F.concat(cut, whole)))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each of the distinct ``(word, n)`` that has words one edit away.

    An edit inserts, deletes or replaces one character. ``best`` is the near word with the
    largest ``n`` as a struct ``(rank, word)``, where ``rank`` is ``-n``; of several, the first in
    code-point order. Words must not hold the character NUL, which marks their ends.
    """
    run = Window.partitionBy("prefix")
    own = F.struct((-F.col("n")).alias("rank"), "word")
    scanned = _rotations(words).withColumn("own", own).select(
        "*",
        F.count_if("edited").over(run).alias("n_edited"),
        F.count_if("first").over(run).alias("n_first"),
        F.min(F.when(F.col("edited"), F.col("own"))).over(run).alias("best_edited"),
        F.min(F.when(F.col("first"), F.col("own"))).over(run).alias("best_first"),
        F.min(F.when(~F.col("edited"), F.col("own"))).over(run).alias("whole"),
    )
    second = F.min(F.when(F.col("edited") & (F.col("own") != F.col("best_edited")), F.col("own"))).over(run)
    scanned = scanned.withColumn("second", second)
    replaced = F.when(F.col("own") == F.col("best_edited"), F.col("second")).otherwise(F.col("best_edited"))
    shorter = F.when(F.col("first"), F.col("whole"))
    near = F.when(F.col("edited"), F.col("n_edited") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("n_first"))
    best = F.when(F.col("edited"), F.least(replaced, shorter)).otherwise(F.col("best_first"))
    found = scanned.select("word", near.alias("near"), best.alias("best")).where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame, *, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per row of the distinct words ``(word, n)``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them if it is at
    least ``times`` as frequent as the word, else null, and ``form_n`` its count; ``root`` is where
    following forms ends, the word itself if it has none. Null words are left out.
    """
    words = stored(words.where("word is not null").select("word", "n"), "words")
    count = -F.col("best.rank")
    taken = count >= F.col("n") * times
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, F.col("best.word")).alias("form"), F.when(taken, count).alias("form_n")
    )
    found = stored(found, "forms")

    # Forms grow more frequent at every step, so paths are short; each round doubles the steps taken.
    steps = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.join(steps.toDF("root", "further"), "root", "left")
        if onward.where("further is not null").isEmpty():
            break
        steps = stored(onward.select("word", F.coalesce("further", "root").alias("root")), "roots")
    out = found.join(steps, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
