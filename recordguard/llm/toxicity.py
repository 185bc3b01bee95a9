"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols: insult, threat, target,
negation, reported speech. Small transducers then rewrite the symbols one after
another and are composed into a single machine: negation marks the insults and
threats that follow it closely, reported speech those in the rest of its clause,
and a target near an insult or threat makes it directed. What the machine emits
is counted per document, and a logistic model weighs the counts. Clauses without
an insult or threat emit nothing and are skipped.

The insults come from a short built-in list and from labelled texts: words that
are used almost only in toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordguard.llm.tables import Scratch, bounded_sample
from recordguard.llm.words import in_pieces

# Words in English, German, French and Spanish.
INSULTS = "idiot idiots moron morons stupid scum trash worthless pathetic loser losers disgusting clown imbecile dumb dummkopf abschaum connard imbécile estúpido basura".split()
THREATS = "kill murder hurt beat stab shoot burn destroy töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours u she he him her they them people dich du euch ihr toi vous ti usted ustedes".split()
NEGATIONS = "not never no isn't aren't don't won't nicht kein keine niemals pas jamais nunca".split()
REPORTS = "said says wrote called claimed alleged quoted reportedly sagte schrieb dit dijo".split()

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
OUTPUTS = ("insult", "directed insult", "negated insult", "reported insult", "threat", "directed threat", "negated threat", "reported threat")


class Transducer(NamedTuple):
    """``step[state, symbol]`` is the next state and what is emitted; other symbols pass and go to ``rest[state]``."""

    step: dict
    rest: dict

    def read(self, state, symbol: str):
        return self.step.get((state, symbol), (self.rest.get(state, state), symbol))


def compose(first: Transducer, second: Transducer, symbols: tuple[str, ...]) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``."""
    step, waiting, seen = {}, [(0, 0)], {(0, 0)}
    while waiting:
        state = waiting.pop()
        for symbol in symbols:
            one, middle = first.read(state[0], symbol)
            two, out = second.read(state[1], middle)
            step[state, symbol] = ((one, two), out)
            if (one, two) not in seen:
                seen.add((one, two))
                waiting.append((one, two))
    names = {s: (0 if s == (0, 0) else s) for s in seen}
    return Transducer({(names[s], x): (names[t], out) for (s, x), (t, out) in step.items()}, {})


def _grammar() -> Transducer:
    symbols = ("insult", "threat", "target", "negation", "report", "other")
    # A negation holds for three more words, a target for four, reported speech to the end of the clause.
    negation = {(s, "negation"): (3, "other") for s in range(4)}
    target = {(s, "target"): (4, "other") for s in range(5)}
    for hit in ("insult", "threat"):
        # One without a target before it waits three more words for a target.
        target[0, hit] = ((hit, 3), hit)
        for wait in (1, 2, 3):
            target[(hit, wait), "target"] = (4, f"directed {hit}")
            target |= {((hit, wait), other): ((other, 3), other) for other in ("insult", "threat")}
    report = {(s, "report"): (1, "other") for s in range(2)}
    for hit in ("insult", "threat"):
        negation |= {(s, hit): (0, f"negated {hit}") for s in (1, 2, 3)}
        target |= {(s, hit): (s - 1, f"directed {hit}") for s in (1, 2, 3, 4)}
        report |= {(1, kind): (1, f"reported {hit}") for kind in (hit, f"directed {hit}")}
    fade = {s: s - 1 for s in range(1, 5)}
    waiting = {(hit, wait): (hit, wait - 1) if wait > 1 else 0 for hit in ("insult", "threat") for wait in (1, 2, 3)}
    first = compose(Transducer(negation, fade), Transducer(target, fade | waiting), symbols)
    return compose(first, Transducer(report, {}), symbols)


_MACHINE = _grammar()


class ToxicityModel(NamedTuple):
    insults: list[str]
    weights: list[float]  # one per output of the grammar, then the constant


class Matcher:
    def __init__(self, insults: list[str]) -> None:
        self.symbols = {w: s for words, s in ((TARGETS, "target"), (NEGATIONS, "negation"), (REPORTS, "report"), (THREATS, "threat"), (insults, "insult")) for w in words}
        hits = sorted({*insults, *THREATS})
        self.hit = re.compile(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, hits)) + r")(?![^\W\d_])")

    def features(self, text: str) -> list[float]:
        """How often the text's clauses match each output of the grammar, on a log scale."""
        text = text.lower()
        found: Counter[str] = Counter()
        end = 0
        for match in self.hit.finditer(text):
            if match.start() < end:
                continue  # its clause has been read
            before = max(text.rfind(c, end, match.start()) for c in ".!?;:\n")
            stop = _CLAUSE.search(text, match.end())
            start, end = max(before + 1, end), stop.start() if stop else len(text)
            state = 0
            for word in _WORD.findall(text, start, end):
                state, out = _MACHINE.read(state, self.symbols.get(word, "other"))
                found[out] += 1
        return [float(np.log1p(found[o])) for o in OUTPUTS]


def _word_uses(batches):
    for batch in in_pieces(batches, "text", 1 << 20):
        uses = []
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = _WORD.findall(text.lower())
            uses += [(word, before, toxic) for word, before in set(zip(words, ["", *words]))]
        columns = zip(*uses) if uses else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()))], names=["word", "before", "toxic"])


def _marking_words(rows: DataFrame, precision: float) -> list[str]:
    """Words used almost only in toxic texts, beyond what chance gives among all words.

    A word's uses after the same word count once, so that copies of a text do not
    add up. With ``n`` uses of which a share ``q`` is toxic, against a share ``p``
    over all words, chance does this with a probability of at most
    ``exp(-n * KL(q, p))``, which must stay below 0.05 over all words tried.
    """
    uses = rows.select("text", "toxic").mapInArrow(_word_uses, "word string, before string, toxic int").distinct()
    words = uses.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    total = words.agg(F.sum("toxic"), F.sum("n"), F.count("*")).first()
    if not total[0] or total[0] == total[1]:
        return []
    p, q = total[0] / total[1], F.col("toxic") / F.col("n")
    divergence = q * F.log(q / p) + F.when(q < 1, (1 - q) * F.log((1 - q) / (1 - p))).otherwise(0.0)
    chosen = words.where((q >= precision) & (F.col("n") * divergence >= float(np.log(total[2] / 0.05))))
    return [r.word for r in chosen.select("word").orderBy("word").collect()]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    """Newton's method; both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge * len(y) / 100] * (len(w) - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - y)) + penalty @ w
        w -= np.linalg.solve((x * (share * p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, gradient)
    return w


def learn_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text", label: str = "toxic", per_label: int = 5000, precision: float = 0.8, seed: int = 5
) -> ToxicityModel:
    """Fit lexicon and weights on about ``per_label`` texts of each label (1 toxic, 0 not).

    The labels are a column of ``docs`` or stand in a table ``labels`` under the same key.
    The sample is chosen from them alone, so only its texts are gathered, once.
    Rows with a null text or label are left out. Without any toxic or any other
    text the built-in insults stay and any match counts as toxic.
    """
    marked = (docs if labels is None else labels).select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic"))
    chosen = F.broadcast(bounded_sample(marked.where("toxic in (0, 1)"), "toxic", "id", per_label, seed))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null")
    rows = Scratch(docs, "toxicity").save(texts.join(chosen, "id"), "sample")
    insults = sorted({*INSULTS, *_marking_words(rows, precision)})
    sample = rows.select(F.col("toxic").cast("long").alias("id"), "text").mapInArrow(_count(insults), "id long, features array<double>").toPandas()
    y = sample.id.to_numpy(float)
    if len({*y}) < 2:
        return ToxicityModel(insults, [4.0] * len(OUTPUTS) + [-2.0])
    return ToxicityModel(insults, _logistic(np.array(sample.features.tolist()), y).tolist())


def _count(insults: list[str]):
    def run(batches):
        matcher = Matcher(insults)
        for batch in in_pieces(batches, "text"):
            found = [matcher.features(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.float64()))], names=["id", "features"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``score`` (0 to 1) and ``matches`` per output of the grammar, on a log scale.

    A null or empty text matches nothing and gets the score of such texts. ``key``
    must be an integer. Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    counted = rows.mapInArrow(_count(model.insults), "id long, features array<double>")
    total = F.lit(model.weights[-1])
    for i, w in enumerate(model.weights[:-1]):
        total += F.col("features")[i] * F.lit(w)
    return counted.select(F.col("id").alias(key), (1 / (1 + F.exp(-total))).alias("score"), F.col("features").alias("matches"))
