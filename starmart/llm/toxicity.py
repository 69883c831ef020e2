"""Toxic passages by maximum-scoring segment search.

Every word has a log-odds score: how much likelier it is in toxic than in clean
text. The rates behind it are smoothed with Dirichlet priors, each word's prior
being the rate of its own prefixes, so an unseen inflection of a toxic stem
still scores. A linear scan (Ruzzo and Tompa, "A linear time algorithm for
finding all maximal scoring subsequences", ISMB 1999) finds all passages whose
scores add up to a local maximum. How high a passage may score by chance follows
an extreme-value distribution (Karlin and Altschul, PNAS 1990); passages above
that are significant, and the sum of their excess is the text's evidence, which
a logistic curve turns into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import fresh_name, record_batches
from starmart.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5, 6, 7, 8)
#: Strength of the prior, in texts.
PRIOR = 4.0
#: A word's score is lowered by this, so that passages of common words add up to less than nothing.
DRIFT = 1.8
EULER = 0.5772156649


def _features(word: str) -> list[str]:
    """The stems of a word from short to long, then the word itself (marked by a final space)."""
    return [word[:n] for n in STEMS if n < len(word)] + [word + " "]


class WordScores(dict):
    """Log-odds by word; words met for the first time are worked out from their stems."""

    def __init__(self, counts: dict[str, tuple[int, int]], base: float, max_kept: int = 100_000):
        super().__init__()
        self.counts, self.base, self.max_kept = counts, base, max_kept

    def __missing__(self, word: str) -> float:
        rate = self.base
        for feature in _features(word):
            toxic, clean = self.counts.get(feature, (0, 0))
            rate = (toxic + PRIOR * rate) / (toxic + clean + PRIOR)
        rate = min(max(rate, 1e-6), 1 - 1e-6)
        score = math.log(rate / (1 - rate)) - math.log(self.base / (1 - self.base)) - DRIFT
        if len(self) >= self.max_kept:
            self.clear()
        self[word] = score
        return score


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` in one pass; ``end`` is exclusive."""
    # Start, end, total before, total after, and the latest earlier segment that began lower (-1: none).
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, lower = i, before, len(found) - 1
        while True:
            # Segments that did not begin lower are stepped over once; later searches follow the link past them.
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            # The latest segment that began lower decides: join it if it also ended lower.
            if lower < 0 or found[lower][3] >= total:
                break
            start, _, low, _, link = found[lower]
            del found[lower:]
            lower = link
        found.append((start, i + 1, low, total, lower))
    return [(s, e, high - low) for s, e, low, high, _ in found]


@dataclass
class ToxicityModel:
    """What scoring needs: feature counts, the chance level of passages, and the final curve."""

    counts: dict[str, tuple[int, int]]
    base: float
    scale: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def passages(self, text: str | None, scores: WordScores) -> list[tuple[int, int, float]]:
        """Significant passages as ``(start, end, excess)``, in characters of the text."""
        words = list(WORD.finditer(text or ""))
        level = self.log_k + math.log(max(1, len(words)))
        out = []
        for s, e, score in maximal_segments([scores[w.group().lower()] for w in words]):
            if (excess := self.scale * score - level) > 0:
                out.append((words[s].start(), words[e - 1].end(), excess))
        return out

    def evidence(self, text: str | None, scores: WordScores) -> float:
        """Summed excess of the significant passages, or how far the best one stays below chance."""
        values = [scores[w] for w in WORD.findall((text or "").lower())]
        level = self.log_k + math.log(max(1, len(values)))
        over = [self.scale * x[2] - level for x in maximal_segments(values)]
        return sum(x for x in over if x > 0) or max(over, default=-level)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.clip(evidence, -30, 30), -30, 30)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = set(WORD.findall((text or "").lower()))
            counts[0 if toxic else 1].update({f for w in words for f in _features(w)})
    both = list(counts[0].keys() | counts[1].keys())
    yield from record_batches({"feature": (both, pa.string()), "toxic": ([counts[0][f] for f in both], pa.int64()),
                               "clean": ([counts[1][f] for f in both], pa.int64())})


def _sample(labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` ids of each label, chosen by a hash of the id."""
    parts = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)]
    return F.broadcast(parts[0].union(parts[1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts_per_class: int = 10_000) -> ToxicityModel:
    """Learn from labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``).

    Half of the labelled texts give the word scores, the other half the chance
    level and the final curve. Each half uses at most ``max_texts_per_class``
    texts of either label, which bounds what reaches the driver. An id labelled
    more than once counts as toxic if any label says so; NULLs are skipped.
    Without both labels in both halves, every text gets the share of toxic labels.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    texts = docs.select("doc_id", "text")
    half = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("half")), F.lit(2))
    first, second = (_sample(known.where(half == h), max_texts_per_class) for h in (0, 1))

    counted = (texts.join(first, "doc_id").select("text", "toxic")
               .mapInArrow(_count_features, "feature string, toxic long, clean long")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where("toxic + clean >= 3").toArrow())
    columns = [c.to_pylist() for c in counted.columns]
    counts = {f: (t, c) for f, t, c in zip(*columns, strict=True)}
    words = [n for f, n in counts.items() if f.endswith(" ")]
    toxic, clean = sum(n[0] for n in words), sum(n[1] for n in words)
    if not toxic or not clean:
        share = known.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel({}, 0.5, slope=0.0, intercept=math.log((share + 1e-6) / (1 - share + 1e-6)))
    model = ToxicityModel(counts, toxic / (toxic + clean))

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value.counts, shared.value.base)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                values = [scores[w] for w in WORD.findall((text or "").lower())]
                rows.append((len(values), [x[2] for x in maximal_segments(values)]))
            yield from record_batches({
                "toxic": (batch["toxic"].to_pylist(), pa.int32()), "n": ([r[0] for r in rows], pa.int32()),
                "segments": ([r[1] for r in rows], pa.list_(pa.float64()))})

    rows = texts.join(second, "doc_id").select("text", "toxic").mapInArrow(
        best, "toxic int, n int, segments array<double>").toArrow().to_pandas()
    _calibrate(model, rows)
    return model


def _calibrate(model: ToxicityModel, rows: pd.DataFrame) -> None:
    """Fit the extreme-value level on clean texts, then the curve on all."""
    top = np.array([max(s, default=0.0) if s is not None else 0.0 for s in rows["segments"]])
    log_n, toxic = np.log(np.maximum(1, rows["n"].to_numpy())), rows["toxic"].to_numpy()
    clean = top[(toxic == 0) & (top > 0)]
    if len(clean) >= 20:
        # Gumbel by moments, around the median so that a few mislabelled texts do not widen it.
        spread = max(0.2, float(np.subtract(*np.percentile(clean, [75, 25]))) / 1.5725)
        model.scale = 1 / spread
        model.log_k = float(np.median(model.scale * top[toxic == 0] - log_n[toxic == 0])) + math.log(math.log(2)) + 3.0
    values = []
    for segments, n in zip(rows["segments"], log_n, strict=True):
        over = [model.scale * s - model.log_k - n for s in segments]
        values.append(sum(x for x in over if x > 0) or max(over, default=-model.log_k - n))
    x, y = np.clip(np.array(values), -30, 30), toxic.astype(float)
    if not 0 < y.sum() < len(y):
        model.slope, model.intercept = 0.0, math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return
    a, b = 0.0, 0.1
    for _ in range(50):  # Newton steps with a small ridge, so that separable labels stay finite
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        w = p * (1 - p) + 1e-9
        grad = np.array([(y - p).sum() - 0.01 * a, ((y - p) * x).sum() - 0.01 * b])
        hess = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.clip(np.linalg.solve(hess, grad), -2, 2)
        a, b = a + step[0], b + step[1]
        if abs(step).max() < 1e-6:
            break
    model.intercept, model.slope = float(a), max(0.0, float(b))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic, as a column; NULL and empty texts get a score too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        scores = WordScores(model.counts, model.base)
        for batch in batches:
            yield pd.Series(model.probability(np.array([model.evidence(t, scores) for t in batch], dtype=float)))

    return score(F.col(text))


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, start, end, excess)`` of every significant passage, in characters of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = WordScores(model.counts, model.base)
        for batch in batches:
            rows = [(i, *p) for i, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                    for p in model.passages(t, scores)]
            kinds = (batch["doc_id"].type, pa.int64(), pa.int64(), pa.float64())
            yield from record_batches({c: ([r[k] for r in rows], kinds[k])
                                       for k, c in enumerate(("doc_id", "start", "end", "excess"))})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, start long, end long, excess double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept for measuring: a third of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out.

    ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; all columns stay."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = fit_toxicity(docs, labels)
    score = fresh_name(docs, "toxicity")
    return docs.withColumn(score, toxicity_score(spark, model)).where(F.col(score) < threshold).drop(score)
