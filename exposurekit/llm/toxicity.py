"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a clause in order: one finds threats, one tells which words are
negated or reported, one whether the clause is aimed at someone. Their composition says what each insult,
and each threat followed by its target, counts. Insults are whole words and word stems with learned
weights; the weight of a threat is learned too. A document's score joins these matches: how much a
negated, reported or aimed one counts is fitted on labelled rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposurekit.llm.batches import record_batch, slices, text_rows

#: Letters that make a stem.
STEM = 5
_WORDS = re.compile(r"[^\W\d_]+")
_CLAUSES = re.compile(r"[.!?;:,\n|]+")

#: Words that the transducers react to, in English, German, French and Spanish. An ``object`` is a target
#: that can stand before the threat, as in "ich werde dich schlagen"; a ``joint`` starts another thought.
CONTEXT = {
    "negated": "not never no nicht kein keine keinen nie ne pas jamais nunca".split(),
    "reported": "said says wrote claimed called sagte sagt schrieb nannte dit disait dijo dice llamó".split(),
    "contrast": "but aber sondern mais pero sino".split(),
    "threat": "kill hurt destroy beat töten töte schlagen schlage tuer frapper matar golpear".split(),
    "target": "you your yourself du ihr tu toi vous tú usted ustedes".split(),
    "object": "dich dir euch te".split(),
    "joint": "if when because wenn weil si quand cuando porque".split(),
}
_SYMBOLS = {word: symbol for symbol, words in CONTEXT.items() for word in words}
_THREATS = frozenset(CONTEXT["threat"])

#: Next state by state and symbol. ``None`` stands for all other symbols; without it they keep the state.
SCOPE = {("stated", "negated"): "doubted", ("stated", "reported"): "doubted", ("doubted", "contrast"): "stated"}
THREAT = {
    ("idle", "threat"): "verb",
    ("idle", "object"): "object",
    ("verb", "target"): "threatened",
    ("verb", "object"): "threatened",
    ("verb", "joint"): "idle",
    ("object", "threat"): "threatened",
    ("object", "joint"): "idle",
    ("threatened", "threat"): "verb",
    ("threatened", "object"): "object",
    ("threatened", None): "idle",
}
AIM = {("open", "target"): "aimed", ("open", "object"): "aimed"}
_START = ("stated", "idle", "open")


def composed(*transducers: dict) -> dict[tuple[tuple[str, ...], str | None], tuple[str, ...]]:
    """One transducer whose states join those of all ``transducers``, which read the same symbols."""
    states = [sorted({state for state, _ in t} | set(t.values())) for t in transducers]
    return {
        (state, symbol): tuple(
            t.get((part, symbol), t.get((part, None), part)) for t, part in zip(transducers, state, strict=True)
        )
        for state in product(*states)
        for symbol in [*CONTEXT, None]
    }


_STEPS = composed(SCOPE, THREAT, AIM)


def plain(text: str | None) -> str:
    """Lower case, with "isn't" as "is not"."""
    return (text or "").lower().replace("n't", " not").replace("n’t", " not")


@dataclass(frozen=True)
class ClauseGrammar:
    """Insult weights by word and by stem (with a trailing ``*``), and what each clause kind counts.

    ``threat`` is the weight of a threat at someone by a usual verb; ``threats`` has further verbs, with
    weights of their own. ``scale`` is the evidence at which a document's score
    reaches ``AT_SCALE``.
    """

    insults: dict[str, float]
    counts: dict[str, float] = field(default_factory=dict)
    scale: float = 0.1
    threat: float = 0.9
    threats: dict[str, float] = field(default_factory=dict)

    def _insult(self, word: str) -> float:
        return max(self.insults.get(word, 0.0), self.insults.get(word[:STEM] + "*", 0.0))

    def _threatens(self, words: Iterable[str]) -> bool:
        return not (_THREATS.isdisjoint(words) and self.threats.keys().isdisjoint(words))

    def matches(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Kind, word and weight of every insult, and of every threat at someone, by its verb."""
        for clause in _CLAUSES.split(text):
            words = _WORDS.findall(clause)
            insults = {w: weight for w in words if (weight := self._insult(w))}
            if not insults and not self._threatens(words):
                continue
            state, verb, found = _START, "", []
            for word in words:
                symbol = _SYMBOLS.get(word) or ("threat" if word in self.threats else None)
                state = _STEPS[state, symbol]
                verb = word if symbol == "threat" else verb
                if state[1] == "threatened":
                    found.append((state[0], verb, self.threats.get(verb, self.threat)))
                if word in insults:
                    found.append((state[0], word, insults[word]))
            for scope, word, weight in found:
                yield "qualified" if scope == "doubted" else "aimed" if state[2] == "aimed" else "plain", word, weight

    def evidence(self, text: str | None) -> dict[str, float]:
        """Evidence per kind: distinct insults and threats, weighed against the length of the text."""
        text = plain(text)
        words = _WORDS.findall(text)
        patterns = set(words)
        patterns |= {w[:STEM] + "*" for w in patterns}
        found = dict.fromkeys(KINDS, 0.0)
        if self.insults.keys().isdisjoint(patterns) and not self._threatens(patterns):
            return found
        strongest: dict[str, str] = {}
        weights: dict[str, float] = {}
        for kind, word, weight in self.matches(text):
            weights[word] = max(weight, weights.get(word, weight))
            strongest[word] = max(kind, strongest.get(word, kind), key=KINDS.index)
        for word, kind in strongest.items():
            found[kind] -= math.log(1 - weights[word]) / math.sqrt(len(words) + 50)
        return found

    def score(self, text: str | None) -> float:
        """Chance that ``text`` is toxic, from its matches."""
        total = sum(self.counts.get(kind, 1.0) * e for kind, e in self.evidence(text).items())
        return 1 - (1 - AT_SCALE) ** (total / self.scale)


#: Kinds of matches, from the weakest to the strongest: negated or reported, plain, aimed at someone.
KINDS = ["qualified", "plain", "aimed"]
#: Score of a document whose evidence equals the scale.
AT_SCALE = 0.3
#: Counts documents with a threat among the patterns; no word looks like it.
_THREAT_PATTERN = "!"
#: Ends the pattern of a word that stands right before a target, as in "murder you".
_AT_TARGET = ">"
#: Least weight of a further threat verb. Chance puts many words before a target, so it takes more evidence.
_LEAST_THREAT = 0.4
_TARGETS = frozenset(CONTEXT["target"] + CONTEXT["object"])


def lower_bound(hits: F.Column, total: F.Column, z: float = 3.0) -> F.Column:
    """Lower Wilson bound of a share, so that rare words need clean evidence."""
    share = hits / total
    spread = F.sqrt(share * (1 - share) / total + z * z / (4 * total * total))
    return (share + z * z / (2 * total) - z * spread) / (1 + z * z / total)


def _before_targets(text: str) -> set[str]:
    """Patterns of the words that stand right before a target in their clause, and have no role yet."""
    found = set()
    for clause in _CLAUSES.split(text):
        words = _WORDS.findall(clause)
        found |= {a + _AT_TARGET for a, b in zip(words, words[1:]) if b in _TARGETS and a not in _SYMBOLS}
    return found


def learn_grammar(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 40_000,
    least_weight: float = 0.25,
) -> ClauseGrammar:
    """Fit a grammar on at most ``max_documents`` labelled rows, taken by the hash of their id.

    A word or stem is an insult if the share of toxic documents among those that use it is at least
    ``least_weight`` with confidence. A threat weighs as much as the share of toxic documents among those
    that threaten someone, where its default weight counts as two documents. A word that is far more
    toxic right before a target than elsewhere is a further threat verb, and no insult. Rows without a label are ignored.
    """
    chosen = (
        labels.where(labels[label_col].isNotNull())
        .select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_documents)
        .dropDuplicates(["doc_id"])
    )
    rows = text_rows(documents, id_col, text_col).join(F.broadcast(chosen), "doc_id")
    # A quarter of the sample calibrates scores, on documents that no insult was learned from.
    kept_back = F.xxhash64("doc_id") % 4 == 0
    threats = ClauseGrammar({})
    is_threat = F.col("pattern") == _THREAT_PATTERN
    threat_weight = (F.col("toxic") + 2 * threats.threat) / (F.col("total") + 2)

    def used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 8 << 20):
            seen = [Counter(), Counter()]
            for text, label in zip(piece.column("text").to_pylist(), piece.column("label").to_pylist()):
                text = plain(text)
                words = set(_WORDS.findall(text))
                seen[label > 0].update(words | {w[:STEM] + "*" for w in words if len(w) > STEM})
                seen[label > 0].update(_before_targets(text))
                if not _THREATS.isdisjoint(words) and any(kind == "aimed" for kind, *_ in threats.matches(text)):
                    seen[label > 0][_THREAT_PATTERN] += 1
            both = list(seen[0] | seen[1])
            yield record_batch(
                pattern=pa.array(both, pa.string()),
                toxic=pa.array([seen[1][p] for p in both], pa.int64()),
                total=pa.array([seen[0][p] + seen[1][p] for p in both], pa.int64()),
            )

    patterns = (
        rows.where(~kept_back)
        .mapInArrow(used, "pattern string, toxic bigint, total bigint")
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .where(is_threat | (F.col("toxic") >= 3))
        .select(
            "pattern",
            F.when(is_threat, threat_weight).otherwise(lower_bound(F.col("toxic"), F.col("total"))).alias("weight"),
        )
        .where(is_threat | (F.col("weight") >= least_weight))
    )
    # The sample bounds the number of patterns.
    insults = {row["pattern"]: row["weight"] for row in patterns.collect()}
    threat = insults.pop(_THREAT_PATTERN, threats.threat)
    aimed = {p[:-1]: insults.pop(p) for p in list(insults) if p.endswith(_AT_TARGET)}
    verbs = {
        word: weight for word, weight in aimed.items() if weight >= max(_LEAST_THREAT, 1.5 * insults.get(word, 0))
    }
    for word in verbs:
        own = insults.pop(word, None)
        # A stem that rests on this word alone goes with it.
        if own is not None and insults.get(word[:STEM] + "*") == own:
            del insults[word[:STEM] + "*"]
    grammar = ClauseGrammar(insults, threat=threat, threats=verbs)

    def weighed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 8 << 20):
            found = [grammar.evidence(text) for text in piece.column("text").to_pylist()]
            yield record_batch(
                toxic=piece.column("label"), **{k: pa.array([e[k] for e in found], pa.float64()) for k in KINDS}
            )

    kinds = ", ".join(f"{kind} double" for kind in KINDS)
    judged = rows.where(kept_back).mapInArrow(weighed, f"toxic int, {kinds}").collect()
    return calibrated(grammar, np.array([list(row) for row in judged], float).reshape(-1, 1 + len(KINDS)))


def calibrated(grammar: ClauseGrammar, judged: np.ndarray) -> ClauseGrammar:
    """Choose what clause kinds count, and the scale, for the best F1 on judged documents.

    ``judged`` has a row per document: its label, then its evidence per kind.
    """
    best = (0.0, grammar.counts, grammar.scale)
    toxic = judged[:, 0] > 0
    for qualified, aimed in ((1.0, 1.0), (0.5, 1.0), (0.0, 1.0), (1.0, 1.5), (0.5, 1.5), (0.0, 1.5)):
        total = judged[:, 1:] @ np.array([qualified, 1.0, aimed])
        order = np.argsort(-total, kind="stable")
        hits = np.cumsum(toxic[order])
        quality = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
        following = np.append(total[order][1:], 0.0)
        quality[(total[order] <= following) | (total[order] <= 0)] = 0
        if len(quality) and quality.max() > best[0]:
            at = int(quality.argmax())
            scale = (total[order][at] + following[at]) / 2
            best = (quality[at], dict(zip(KINDS, (qualified, 1.0, aimed), strict=True)), float(scale))
    return replace(grammar, counts=best[1], scale=best[2])


def score_toxicity(
    documents: DataFrame, grammar: ClauseGrammar, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, score)`` for every row: 0 for a null text or one without a match, at most 1."""
    rows = text_rows(documents, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 8 << 20):
            scores = [grammar.score(text) for text in piece.column("text").to_pylist()]
            yield record_batch(doc_id=piece.column("doc_id"), score=pa.array(scores, pa.float64()))

    return rows.mapInArrow(scored, f"doc_id {id_type}, score double")
