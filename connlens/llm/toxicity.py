"""Toxicity scores from a weighted finite-state grammar over clauses.

Two transducers are composed. The lexicon reads a word and writes its class: insult,
threat, target, negation, report or other; insults are word stems with weights. The clause
grammar reads classes and writes a match where an insult stands, or where a threat reaches a
target, together with what surrounds it: whether it is aimed at someone, negated, or reported
as said by others. Stems and the weight of each surrounding are learned from labelled texts.
Many insults are also plain words, so one aimed at nobody weighs little until labels say more.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Insults known without any labels; learned stems come on top.
INSULTS = (
    "clown disgusting idiot imbecile loser moron pathetic scum stupid trash worthless "
    "abschaum arschloch dummkopf trottel abruti connard crétin ordure estúpido gilipollas imbécil escoria"
).split()
#: Verbs that threaten when they reach a target.
THREATS = "kill hurt beat destroy shoot stab strangle töten verprügeln umbringen tuer frapper détruire matar golpear destruir".split()
#: Words for the person spoken to or about.
TARGETS = "you your yourself u him her them du dich dir euch ihn sie toi te vous ti usted ustedes".split()
NEGATIONS = "not never no isn't aren't wasn't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says say called calls wrote writes claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

#: Words that a negation, a report and a target reach.
REACH = {"negation": 3, "report": 8, "target": 4}

#: Shortest and longest stem that is learned.
STEMS = (4, 12)

#: The share of toxic texts that is expected for a match before any is seen, and how many texts that weighs.
PRIOR = {"plain": 0.9, "unaimed": 0.4, "softened": 0.4}
PRIOR_TEXTS = 4

#: Share of toxic texts, among those that have it, from which on a word beginning can be a stem.
LEAST_WEIGHT = 0.8

#: Toxic texts with different words around it that a stem must explain.
LEAST_TEXTS = 3

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def _clause_grammar() -> dict[tuple, tuple[tuple, tuple | None]]:
    """The composed machine: from (state, word class) to the next state and what it writes.

    A state counts down how far the last target, negation, report and threat still reach.
    """
    steps = {}
    reach = [REACH["target"], REACH["negation"], REACH["report"], REACH["target"]]
    for state in product(*[range(n + 1) for n in reach]):
        for at, kind in enumerate(["target", "negation", "report", "threat", "insult", "other"]):
            after = tuple(reach[i] if i == at else max(0, n - 1) for i, n in enumerate(state))
            target, negated, reported, threat = (n > 0 for n in state)
            wrote = None
            if kind == "insult":
                wrote = ("insult", target, negated, reported)
            elif kind == "target" and threat:
                wrote = ("threat", True, negated, reported)
                after = (*after[:3], 0)
            steps[state, kind] = (after, wrote)
    return steps


@dataclass
class Grammar:
    """Stem weights, aimed and unaimed, the weight of each surrounding and the share of toxic texts without a match."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, PRIOR["plain"]))
    softened: float = PRIOR["softened"]
    threat: float = PRIOR["plain"]
    unmatched: float = 0.05
    unaimed: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.classes = {w: k for k, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in ws}
        self.steps = _clause_grammar()
        self.lengths = sorted({len(x) for x in self.stems})
        self.anchors = [*self.stems, *THREATS]

    def stem(self, word: str) -> str | None:
        return next((word[:n] for n in self.lengths if word[:n] in self.stems), None)

    def matches(self, text: str | None) -> list[tuple[str | None, tuple]]:
        """The stem (null for threats) and surrounding of every match."""
        text = (text or "").lower()
        if not any(x in text for x in self.anchors):
            return []
        found = []
        for clause in _CLAUSE.split(text):
            if not any(x in clause for x in self.anchors):
                continue
            state = (0, 0, 0, 0)
            for word in _WORD.findall(clause):
                stem = self.stem(word)
                kind = "insult" if stem else self.classes.get(word, "other")
                state, wrote = self.steps[state, kind]
                if wrote:
                    found.append((stem, wrote))
        return found

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic: one match that is meant is enough.

        Of softened and unaimed matches only the strongest counts, as long texts repeat them.
        """
        clean, weak = 1 - self.unmatched, 0.0
        for stem, (_, target, negated, reported) in self.matches(text):
            weight = self.threat if not stem else self.stems[stem] if target else self.unaimed.get(stem, PRIOR["unaimed"])
            if negated or reported:
                weak = max(weak, weight * self.softened)
            elif not target:
                weak = max(weak, weight)
            else:
                clean *= 1 - weight
        return 1 - clean * (1 - weak)


def _share(toxic: int, clean: int, prior: float) -> float:
    return (toxic + prior * PRIOR_TEXTS) / (toxic + clean + PRIOR_TEXTS)


def _begins(text: str, among: Iterable[str] | None = None) -> dict[str, tuple[str, str]]:
    """The word beginnings of a text that may become stems, each with the words around its first use."""
    low, high = STEMS
    words = _WORD.findall(text.lower())
    first = {w: i for i, w in reversed([*enumerate(words)])}
    out = {}
    for w, i in first.items():
        for n in range(low, min(high, len(w)) + 1):
            if among is not None and w[:n] not in among:
                if n == low:
                    break
                continue
            out.setdefault(w[:n], (words[i - 1] if i else "", words[i + 1] if i + 1 < len(words) else ""))
    return out


def learn_stems(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Word beginnings that tell toxic texts from clean ones, each with its weight.

    Stems are taken one by one, each time the one that explains most toxic texts not yet
    explained. Copies of one text share all their words, so a text counts for a stem only if
    the words around it are new.
    """
    count: Counter = Counter()
    for text in toxic:
        count.update(_begins(text).keys())
    count = Counter({x: n for x, n in count.items() if n >= LEAST_TEXTS})
    in_clean: Counter = Counter()
    heads = {x[: STEMS[0]] for x in count}
    for text in clean:
        in_clean.update(_begins(text, count.keys() | heads).keys() & count.keys())
    strong = {x for x, n in count.items() if _share(n, in_clean[x], PRIOR["plain"]) >= LEAST_WEIGHT}
    holders: dict[str, dict[int, tuple[str, str]]] = defaultdict(dict)
    for i, text in enumerate(toxic):
        for x, around in _begins(text, strong | {x[: STEMS[0]] for x in strong}).items():
            if x in strong:
                holders[x][i] = around
    stems: dict[str, float] = {}
    open_texts = set(range(len(toxic)))
    while holders:
        gain = {x: len({around for i, around in at.items() if i in open_texts}) for x, at in holders.items()}
        best = max(gain, key=lambda x: (gain[x], len(x), x))
        if gain[best] < LEAST_TEXTS:
            break
        stems[best] = _share(count[best], in_clean[best], PRIOR["plain"])
        open_texts -= holders[best].keys()
        holders = {x: at for x, at in holders.items() if gain[x] >= LEAST_TEXTS and x != best}
    return stems


def fit(texts: Iterable[tuple[str | None, int | None]]) -> Grammar:
    """A grammar from labelled texts; rows without a label are left out."""
    known = [(text or "", bool(label)) for text, label in texts if label is not None]
    grammar = Grammar()
    unexplained = [text for text, label in known if label and not grammar.matches(text)]
    if unexplained:
        grammar = Grammar({**grammar.stems, **learn_stems(unexplained, [text for text, label in known if not label])})
    seen: dict[str | tuple, list[int]] = defaultdict(lambda: [0, 0])
    for text, label in known:
        found = {(("softened" if s[2] or s[3] else "aimed" if s[1] else "unaimed") if stem else "threat", stem) for stem, s in grammar.matches(text)}
        # A weaker match tells something only where nothing stronger matched.
        kind = next((x for x in ("aimed", "threat", "unaimed", "softened") if any(x == k for k, _ in found)), "none")
        for x in (kind, *(x for x in found if x[0] == kind)):
            seen[x][not label] += 1
    # The weight of a learned stem comes from texts with any surrounding.
    unaimed = {x: PRIOR["unaimed"] if x in INSULTS else weight for x, weight in grammar.stems.items()}
    return Grammar(
        {x: _share(*seen["aimed", x], PRIOR["plain"]) for x in grammar.stems},
        softened=_share(*seen["softened"], PRIOR["softened"]),
        threat=_share(*seen["threat"], PRIOR["plain"]),
        unmatched=min(0.3, _share(*seen["none"], 0.05)),
        unaimed={x: _share(*seen["unaimed", x], prior) for x, prior in unaimed.items()},
    )


def held_out(id_column: Column) -> Column:
    """Whether a row is kept from learning: a fifth, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_from_tables(docs: DataFrame, labels: DataFrame, *, max_rows: int = 8000) -> Grammar:
    """A grammar from the labelled documents that are not held out.

    At most ``max_rows`` of them are used, the first in an order by hash; that bounds what
    the driver holds. Rows without id, text or label are left out; without any row the
    grammar has only the words known beforehand.
    """
    ids = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    ids = ids.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    return fit((r["text"], r["toxic"]) for r in texts.join(F.broadcast(ids), "doc_id").select("text", "toxic").collect())


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The toxicity score of a text column, 0 to 1; null and empty texts get the score of a text without matches."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(x.as_py()) for x in texts], pa.float64())

    return score(text.cast("string"))
