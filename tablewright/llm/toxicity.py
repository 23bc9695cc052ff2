"""Toxic passages of documents: maximum-scoring segments of token log-odds.

A word's score says how much more often toxic documents hold it, or a word that begins alike, than others
do; so inflected forms count that no labelled text holds.  In a text, the scores of
its tokens rise above a steady decline only where such tokens gather; every maximal stretch that does so
is a candidate passage.  Long clean texts reach higher scores by chance than short ones, so passages are
measured against the extreme-value distribution of the best score that chance gives in a text of that
length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import bounded_sample
from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

# The model is learned from about so many labelled documents at most, picked by a hash of their id.
MAX_TRAINING_DOCS = 6_000
FORMS_AT_ONCE = 100
# Besides whole words, beginnings of so many letters are learned.
BEGINNINGS = (4, 5, 6)
# Every token outside the model lowers a passage's score by this much.
DECLINE = 0.25
# Each form starts with this many documents of either label.
PRIOR_DOCS = 0.5
# Scores are lowered by this many standard errors, so that rare forms need more evidence.
CAUTION = 1.0
# So many forms may get into the model by chance, of all that were looked at.
FALSE_FORMS = 5
# A passage counts if chance gives one as good in fewer than this share of clean texts of the same length.
SIGNIFICANCE = 0.01
TOXIC_FROM = 0.7

MAX_REMEMBERED = 500_000

_TOKEN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` of toxic forms; ``rate`` and ``scale`` of the extreme-value distribution; and the line
    ``intercept + slope * surprise`` that turns a text's evidence into log-odds."""

    scores: dict[str, float]
    rate: float
    scale: float
    intercept: float
    slope: float

    def surprise(self, score: float, n_tokens: int) -> float:
        """-log10 of the chance that a clean text of this length holds a passage of at least ``score``."""
        if score <= 0:
            return 0.0
        expected = self.scale * max(n_tokens, 1) * math.exp(-self.rate * score)
        chance = -math.expm1(-expected)
        return min(-math.log10(max(chance, 1e-30)), 30.0)

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-(self.intercept + self.slope * surprise)))


def segments(scored: list[tuple[int, float]], decline: float = DECLINE) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first position, last position, score), in order.

    ``scored`` holds (position, score) of the tokens with a score, by position; every other token scores
    ``-decline``.  One pass keeps a stack of candidates; a new one joins those that it can only gain from.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, running total before and after
    total, at = 0.0, 0
    for position, score in scored:
        total -= decline * (position - at)
        first, before = position, total
        total += score
        at = position + 1
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= before:
                k -= 1
            elif found[k][3] >= total:
                break
            else:
                first, before = found[k][0], found[k][2]
                del found[k:]
                k -= 1
        found.append((first, position, before, total))
    return [(first, last, after - before) for first, last, before, after in found]


def tokens(text: str) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _TOKEN.findall(text.lower())


def forms(word: str) -> list[str]:
    """What is known of a word: itself and its beginnings, which end in a hyphen."""
    return [word, *(word[:k] + "-" for k in BEGINNINGS if len(word) >= k)]


class WordScores(dict):
    """Scores of words by the highest score of their forms, 0 for unknown ones; filled as words are met."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.by_form = scores

    def __missing__(self, word: str) -> float:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        score = self[word] = max((self.by_form.get(f, 0.0) for f in forms(word)), default=0.0)
        return score


def find_passages(text: str, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and the segments of the text."""
    found = [scores[w] for w in tokens(text)]
    return len(found), segments([(i, s) for i, s in enumerate(found) if s]) if any(found) else []


def log_odds(toxic_docs: int, clean_docs: int, n_toxic: int, n_clean: int) -> float:
    """How much likelier a toxic document holds something than a clean one, cautiously."""
    toxic, clean = toxic_docs + PRIOR_DOCS, clean_docs + PRIOR_DOCS
    odds = math.log(toxic / (n_toxic + 2 * PRIOR_DOCS - toxic)) - math.log(clean / (n_clean + 2 * PRIOR_DOCS - clean))
    return odds - CAUTION * math.sqrt(1 / toxic + 1 / clean)


def chance_of(toxic_docs: int, docs: int, share: float) -> float:
    """Upper bound of the chance that so many of ``docs`` are toxic when ``share`` of all are."""
    seen = toxic_docs / max(docs, 1)
    if seen <= share:
        return 1.0
    gain = seen * math.log(seen / share)
    if seen < 1:
        gain += (1 - seen) * math.log((1 - seen) / (1 - share))
    return math.exp(-docs * gain)


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the model from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks.

    Rows with a NULL label are ignored.  Texts that share their two longest words are mostly copies and
    count once, or their other words would seem to be signs of what they are labelled as.  Without a toxic and a clean document
    nothing is known and every text gets the share of toxic ones, 0 if there are none.
    """
    known = bounded_sample(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id", MAX_TRAINING_DOCS)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id")

    def distinct_forms(batches: Iterator) -> Iterator:
        # A text has many forms, so they are handed on for a few texts at a time.
        for frame in (batch[k : k + FORMS_AT_ONCE].copy() for batch in batches for k in range(0, len(batch), FORMS_AT_ONCE)):
            words = [set(tokens(t)) for t in frame["text"]]
            frame["forms"] = [sorted({f for w in found for f in forms(w)}) for found in words]
            frame["longest"] = [" ".join(sorted(found, key=lambda w: (-len(w), w))[:2]) for found in words]
            yield frame

    rows = rows.select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.mapInPandas(distinct_forms, "text string, toxic int, forms array<string>, longest string")
    rows = materialize(spark, rows.groupBy("longest").agg(F.max(F.struct("toxic", "text", "forms")).alias("row")).select("row.*"), "labelled")
    n_toxic, n_clean = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    if not n_toxic or not n_clean:
        share = min(max(n_toxic / max(n_toxic + n_clean, 1), 1e-9), 1 - 1e-9)
        return ToxicityModel({}, 1.0, 1.0, math.log(share / (1 - share)), 0.0)

    counted = rows.select("toxic", F.explode("forms").alias("form")).groupBy("form")
    counted = counted.agg(F.count_if(F.col("toxic") == 1).alias("toxic_docs"), F.count("*").alias("docs")).where("docs > 1")
    counted = materialize(spark, counted, "forms")
    share, highest = n_toxic / (n_toxic + n_clean), FALSE_FORMS / max(counted.count(), 1)
    # By chance, all of n documents are toxic with a probability of share**n; only forms that could get in are read.
    likely = counted.where((F.col("toxic_docs") * math.log(share) < math.log(highest)) & (F.col("toxic_docs") > share * F.col("docs")))
    likely = likely.orderBy("form").collect()  # no more than the sample has

    def scores(toxic_less: int = 0, clean_less: int = 0) -> dict[str, float]:
        """Scores of the forms that are no chance, with so many documents of each label left out."""
        found = {}
        for form, toxic_docs, docs in likely:
            t, c = toxic_docs - toxic_less, max(docs - toxic_docs - clean_less, 0)
            if chance_of(t, t + c, share) <= highest:
                found[form] = log_odds(t, c, n_toxic - toxic_less, n_clean - clean_less)
        return {f: s for f, s in found.items() if s > 0}

    # A training document is scored by what the others teach, or it would look better known than new ones.
    without_toxic, without_clean = scores(toxic_less=1), scores(clean_less=1)

    def best(batches: Iterator) -> Iterator:
        import pandas as pd

        known = {True: WordScores(without_toxic), False: WordScores(without_clean)}
        for frame in batches:
            found = [find_passages(t, known[label == 1]) for t, label in zip(frame["text"], frame["toxic"], strict=True)]
            top = [max((s for _, _, s in passages), default=0.0) for _, passages in found]
            yield pd.DataFrame({"toxic": frame["toxic"], "n_tokens": [n for n, _ in found], "score": top})

    # Three numbers for each training document.
    seen = rows.select("toxic", "text").mapInPandas(best, "toxic int, n_tokens bigint, score double").collect()
    return _calibrate(scores(), [(int(r.toxic == 1), r.n_tokens, r.score) for r in seen])


def _calibrate(scores: dict[str, float], seen: list[tuple[int, int, float]]) -> ToxicityModel:
    """Fit the extreme-value distribution to the clean documents, then log-odds to both kinds.

    Best scores of clean texts above 0 fall off exponentially; their mean gives the rate, and their number
    for all clean tokens the scale.  Both start from ten texts' worth of a rate of 1.
    """
    import numpy as np

    label, n_tokens, score = (np.array(x, float) for x in zip(*seen, strict=True))
    chance = score[(label == 0) & (score > 0)]
    rate = (len(chance) + 10) / (chance.sum() + 10)
    scale = (len(chance) + 1) / (n_tokens[label == 0].sum() + 1)
    model = ToxicityModel(scores, float(rate), float(scale), 0.0, 0.0)
    x = np.array([model.surprise(s, int(n)) for s, n in zip(score, n_tokens, strict=True)])
    inputs = np.column_stack([np.ones_like(x), x])
    ridge = np.array([1e-3, 1e-1])

    def loss(w) -> float:
        z = inputs @ w
        return float((np.logaddexp(0, z) - label * z).sum() + (ridge * w * w).sum() / 2)

    weights = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (p - label) + ridge * weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(ridge), gradient)
        size = 1.0
        while loss(weights - size * step) > loss(weights) and size > 1e-6:
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return ToxicityModel(scores, float(rate), float(scale), float(weights[0]), float(max(weights[1], 0.0)))


PASSAGES = "array<struct<first_token: int, last_token: int, score: double>>"


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted, passages) for every row of ``docs``.

    ``score`` from 0 to 1 is the probability that the text would be labelled toxic, ``predicted`` is 1
    from 0.7, and ``passages`` lists every significant passage by token position.  A NULL text is an empty
    one.  Only doc_id and text are read, and only the text is scored.
    """
    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        scores_of = WordScores(model.scores)
        least = -math.log10(SIGNIFICANCE)
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                n, found = find_passages(text.as_py() or "", scores_of)
                strong = [model.surprise(s, n) for _, _, s in found]
                scores.append(model.probability(max(strong, default=0.0)))
                passages.append(
                    [
                        {"first_token": a, "last_token": b, "score": s}
                        for (a, b, s), surprise in zip(found, strong, strict=True)
                        if surprise >= least
                    ]
                )
            kind = pa.list_(pa.struct([("first_token", pa.int32()), ("last_token", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)], ["doc_id", "score", "passages"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, passages {PASSAGES}")
    return scored.select("doc_id", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")
