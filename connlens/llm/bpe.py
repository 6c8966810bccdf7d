"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one BPE encoding, and that encoding ends in
exactly one token. The encoder stores that last token per prefix: a token ending at a
position is the right one if BPE leaves it and the last token before it as they are when
both stand together. Reading the last tokens backwards gives the encoding of any prefix,
so bytes can be appended, or replaced near the end, without encoding the start again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pieces that are encoded separately: English contractions, letters, digits and other
#: characters, each run with an optional space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _splitters() -> tuple[re.Pattern, Callable, Callable]:
    """The search for characters past the basic plane, and the splitters without and with them.

    ``re`` splits several times faster than ``regex`` once the categories are spelt out as
    character ranges, but slows down on ranges past the basic plane.
    """

    def ranges(category: str) -> str:
        inside = [bool(x) for x in map(regex.compile(category).match, map(chr, range(0x10000)))]
        edges = np.flatnonzero(np.diff([False, *inside, False])).reshape(-1, 2)
        return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges)

    pattern = PATTERN.replace(r"(?!\S)", "(?![^WHITE])").replace(r"[^\s\p{L}\p{N}]", "[^WHITELETTERNUMBER]")
    pattern = pattern.replace(r"\s", "[WHITE]").replace(r"\p{L}", "[LETTER]").replace(r"\p{N}", "[NUMBER]")
    for name, category in {"WHITE": r"\s", "LETTER": r"\p{L}", "NUMBER": r"\p{N}"}.items():
        pattern = pattern.replace(name, ranges(category))
    return re.compile("[\U00010000-\U0010ffff]"), re.compile(pattern).findall, regex.compile(PATTERN).findall


def split_pieces(text: str) -> list[str]:
    """The pieces of a text, in order; joined they are the text."""
    far, plain, full = _splitters()
    return full(text) if far.search(text) else plain(text)


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes in base64 and the token's rank, per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Vocabulary:
    """Ranks, the merge that makes each token, and which token pairs BPE leaves apart."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.steps = self._tree()
        self._apart: dict[int, bool] = {}
        self._stands: dict[int, bool] = {}
        self._edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}

    def _tree(self) -> dict[int, tuple[int, int]]:
        """A prefix tree of the tokens: from node and next byte to the next node and its token, or -1."""
        nodes: dict[bytes, int] = {b"": 0}
        steps = {}
        for token in sorted(self.ranks):
            for n in range(1, len(token) + 1):
                part = token[:n]
                if part not in nodes:
                    nodes[part] = len(nodes)
                    steps[nodes[part[:-1]] << 8 | part[-1]] = (nodes[part], self.ranks.get(part, -1))
        return steps

    def merged(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """Plain BPE: merge the neighbours of lowest rank, leftmost first, until none merge
        or ``down_to`` parts are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 40))
            if parts[best] + parts[best + 1] not in self.ranks:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def stands(self, token: int) -> bool:
        """Whether BPE encodes the token's own bytes as this token."""
        if token not in self._stands:
            self._stands[token] = self.merged(self.tokens[token]) == [self.tokens[token]]
        return self._stands[token]

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while BPE builds it, last first: the part and
        the rank of the merge that takes it up."""
        key = (token, right)
        if key not in self._edges:
            part, until, out = self.tokens[token], 1 << 40, []
            while True:
                out.append((part, until))
                if len(part) == 1:
                    break
                until = self.ranks[part]
                part = self.merged(part, down_to=2)[-1 if right else 0]
            self._edges[key] = out
        return self._edges[key]

    def apart(self, left: int, right: int) -> bool:
        """Whether BPE encodes the two tokens' joined bytes as just these two tokens.

        It does unless, at some rank, the parts that then meet at the border would merge
        before either is taken up by its own token.
        """
        key = left << 32 | right
        known = self._apart.get(key)
        if known is None:
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            a, b, i, j, known = self._edge(left, True), self._edge(right, False), 0, 0, True
            while i < len(a) and j < len(b):
                (x, x_until), (y, y_until) = a[i], b[j]
                across = self.ranks.get(x + y)
                if across is not None and across < x_until and across <= y_until:
                    known = False
                    break
                # One merge earlier, the part with the later merge was not there yet.
                if self.ranks[x] > self.ranks[y]:
                    i += 1
                else:
                    j += 1
            self._apart[key] = known
        return known


class PrefixEncoder:
    """The encoding of a growing or edited byte string, kept as one last token per prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        vocabulary, last = self.vocabulary, self.last
        step, known, apart = vocabulary.steps.get, vocabulary._apart.get, vocabulary.apart
        old, self.data = len(last), self.data + data
        text = self.data
        last.extend([-1] * len(data))
        # Tokens that start before the new bytes can end among them.
        for start in range(max(0, old - vocabulary.longest + 1), len(text)):
            before = last[start - 1] if start else -1
            node = 0
            for end in range(start, len(text)):
                found = step(node << 8 | text[end])
                if found is None:
                    break
                node, token = found
                if token < 0 or end < old or last[end] >= 0:
                    continue
                if before < 0:
                    fits = vocabulary.stands(token)
                else:
                    fits = known(before << 32 | token)
                    if fits is None:
                        fits = apart(before, token)
                if fits:
                    last[end] = token

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of bytes ``start`` to ``end``; only prefixes past ``start`` are redone."""
        rest = data + self.data[end:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(rest)

    def tokens(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class _Pieces(dict):
    """Encoded pieces as little-endian 32-bit ids, filled when first asked for.

    Once full, the pieces are set aside and those asked for again move back, so common
    ones stay and memory is bounded.
    """

    LIMIT = 400_000

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.aside: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        out = self.aside.get(piece)
        if out is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = [whole] if whole is not None else PrefixEncoder(self.vocabulary, data).tokens()
            out = b"".join([x.to_bytes(4, "little") for x in ids])
        if len(piece) <= 64:
            if len(self) >= self.LIMIT:
                self.aside = dict(self)
                self.clear()
            self[piece] = out
        return out


class TextEncoder:
    """Encodes texts piece by piece and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = Vocabulary(ranks)
        self.pieces = _Pieces(self.vocabulary)
        self.bytes_of = [self.vocabulary.tokens.get(i, b"") for i in range(max(self.vocabulary.tokens, default=-1) + 1)]

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; null encodes as empty."""
        if not text:
            return b""
        return b"".join(map(self.pieces.__getitem__, split_pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, TextEncoder] = {}


def _encoder(file_name: str) -> TextEncoder:
    """The encoder of a rank file that the session has handed to its executors, one per worker."""
    if file_name not in _encoders:
        with open(SparkFiles.get(file_name), "rb") as ranks:
            _encoders[file_name] = TextEncoder(read_ranks(ranks.readlines()))
    return _encoders[file_name]


def encode_texts(docs: DataFrame, ranks_path: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, ids)`` per row of ``docs``; ``ids`` holds little-endian 32-bit token ids.

    Whole texts are encoded. Null and empty texts have no tokens; repeated rows and null
    ids give a row each; other columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            ids = [encoder.encode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def token_digests(docs: DataFrame, ranks_path: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: token count, SHA-256 of the ids, and SHA-256 of the bytes they decode to.

    The same rules as :func:`encode_texts`. Ids are decoded in the task that made them, so
    neither texts nor ids leave it; equal digests of text and decoded bytes prove the
    round trip.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for value in batch.column(1):
                ids = encoder.encode(value.as_py())
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                decoded_sha.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digest, schema).withColumnRenamed("id", id_column)
