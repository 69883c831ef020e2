"""Document quality by an isolation forest over rule statistics.

Fixed rules catch what is certainly no text. For the rest, the numbers behind
such rules (symbols, capitals, repetition, word length) go through random trees:
a document that few random splits set apart from good ones is an anomaly (Liu,
Ting and Zhou, "Isolation Forest", ICDM 2008). The path length below which
documents are dropped is calibrated on labelled ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_work_dir
from starmart.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
TREES, DEPTH, LEAVES = 100, 12, 256
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[str]) -> int:
    """Words inside windows of eight words that occur twice or more, the first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    numbers = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    rolled = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        rolled = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(rolled)]
    _, window, count = np.unique(rolled, return_inverse=True, return_counts=True)
    if len(count) == len(rolled):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[window] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts of ``COUNTS`` and the statistics that the forest looks at; NULL counts as empty."""
    text = text or ""
    words = WORD.findall(text)
    seen: set[str] = set()
    duplicates = filled = 0
    for line in text.split("\n"):
        if WORD.search(line):
            filled += 1
            duplicates += line in seen
            seen.add(line)
    chars, symbols = sum(map(len, words)), sum(map(text.count, SYMBOLS))
    counts = (len(words), chars, symbols, duplicates, repeated_words(words))
    n, c = max(1, len(words)), max(1, chars)
    return counts, (
        math.log1p(len(words)) / 12, min(1, chars / n / 20), min(1, symbols / n), duplicates / max(1, filled), counts[4] / n,
        sum(map(str.isupper, words)) / n, len(set(words)) / n ** 0.8 / 2, min(1, text.count("!") / n),
        sum(map(text.count, "0123456789")) / c, sum(a == b for a, b in zip(words, words[1:], strict=False)) / n)


def _average_path(n: np.ndarray) -> np.ndarray:
    """Average depth of an unsuccessful search in a tree of ``n`` rows: what a leaf of several rows adds."""
    n = np.maximum(n, 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0)


@dataclass
class IsolationForest:
    """Complete binary trees as arrays: the feature and split of each node, and the rows that reach each leaf."""

    features: np.ndarray
    splits: np.ndarray
    extra: np.ndarray
    depths: np.ndarray

    @classmethod
    def plant(cls, width: int, seed: int = 7) -> IsolationForest:
        """Complete random trees for rows of ``width`` numbers, with splits anywhere from 0 to 1 inside a node's box.

        Splitting boxes rather than the range of the rows also sets apart what lies where no good row does.
        """
        rng, nodes = np.random.default_rng(seed), 2 ** (DEPTH + 1)
        features, splits = np.zeros((TREES, nodes), np.int8), np.full((TREES, nodes), np.nan)
        low, high = np.zeros((TREES, 1, width)), np.ones((TREES, 1, width))
        for depth in range(DEPTH):
            level = slice(2 ** depth, 2 ** (depth + 1))
            f = rng.integers(width, size=(TREES, 2 ** depth, 1))
            at = rng.uniform(np.take_along_axis(low, f, 2), np.take_along_axis(high, f, 2))
            features[:, level], splits[:, level] = f[..., 0], at[..., 0]
            low, high = np.repeat(low, 2, 1), np.repeat(high, 2, 1)
            np.put_along_axis(high[:, ::2], f, at, 2)
            np.put_along_axis(low[:, 1::2], f, at, 2)
        depths = np.broadcast_to(np.floor(np.log2(np.maximum(np.arange(nodes), 1))), (TREES, nodes))
        return cls(features, splits, np.zeros((TREES, nodes)), depths)

    def settle(self, reached: np.ndarray) -> IsolationForest:
        """The forest for rows of which ``reached`` (tree, leaf) arrive at each leaf.

        A branch ends where a usual sample of ``LEAVES`` rows would hold one row at most.
        """
        inside = np.zeros(self.splits.shape)
        inside[:, 2 ** DEPTH:] = reached
        for depth in reversed(range(DEPTH)):
            below = inside[:, 2 ** (depth + 1):2 ** (depth + 2)]
            inside[:, 2 ** depth:2 ** (depth + 1)] = below[:, ::2] + below[:, 1::2]
        total = max(1, inside[0, 1])
        usual = np.rint(inside * (min(LEAVES, total) / total))
        return IsolationForest(self.features, np.where(usual > 1, self.splits, np.nan), _average_path(usual), self.depths)

    def nodes(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The node of each tree in turn where every row ends."""
        every = np.arange(len(rows))
        for features, splits in zip(self.features, self.splits, strict=True):
            node = np.ones(len(rows), np.int64)
            for _ in range(DEPTH):
                split = splits[node]
                node = np.where(np.isnan(split), node, 2 * node + (rows[every, features[node]] >= split))
            yield node

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean depth at which the trees isolate each row, to three decimals."""
        total = np.zeros(len(rows))
        for node, extra, depths in zip(self.nodes(rows), self.extra, self.depths, strict=True):
            total += depths[node] + extra[node]
        return np.round(total / TREES, 3)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``features`` for every document; measured ones stay as they are."""
    if "features" in docs.columns:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py()) for t in batch["text"]]
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c) for c in counts.T], pa.array([_fails(*c) for c, _ in found], pa.bool_()),
                 pa.array([f for _, f in found], pa.list_(pa.float64()))], ["doc_id", *COUNTS, "base_failed", "features"])

    kind, columns = docs.schema["doc_id"].dataType.simpleString(), ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {columns}, base_failed boolean, features array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_forest(docs: DataFrame, labels: DataFrame, max_loss: float = 0.005) -> tuple[IsolationForest | None, float]:
    """A forest of good documents, and the least path length that keeps a document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). All labelled
    documents count: half of the good ones shape the forest, the others and the
    bad ones set the threshold, which drops as many bad documents as it can while
    losing at most ``max_loss`` of the good ones. Without good labels there is no
    forest and all is kept.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = measured(docs).where("not base_failed").join(known, "doc_id").select(
        "features", (F.col("quality") == 1).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("shapes"))
    forest = IsolationForest.plant(len(measure("")[1]))

    def arrive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.zeros((TREES, 2 ** DEPTH), np.int64)
        for batch in batches:
            if len(batch):
                for tree, node in enumerate(forest.nodes(_matrix(batch["features"]))):
                    reached[tree] += np.bincount(node - 2 ** DEPTH, minlength=2 ** DEPTH)
        tree, leaf = np.nonzero(reached)
        yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(leaf), pa.array(reached[tree, leaf])], ["tree", "leaf", "rows"])

    # One row for each leaf of the forest at most, however many documents there are.
    leaves = (rows.where("good and shapes").select("features").mapInArrow(arrive, "tree long, leaf long, rows long")
              .groupBy("tree", "leaf").agg(F.sum("rows").alias("rows")).toArrow())
    reached = np.zeros((TREES, 2 ** DEPTH))
    reached[leaves["tree"].to_numpy(), leaves["leaf"].to_numpy()] = leaves["rows"].to_numpy()
    grown = forest.settle(reached)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch["good"], pa.array(grown.path_lengths(_matrix(batch["features"])))], ["good", "length"])

    # Path lengths have three decimals, so few are different.
    found = (rows.where("not (good and shapes)").select("features", "good").mapInArrow(lengths, "good boolean, length double")
             .groupBy("length").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).orderBy("length").toArrow())
    length, good, bad = (found[c].to_numpy() for c in ("length", "good", "bad"))
    if not good.sum() or not reached.any() or good.sum() + reached[0].sum() < 20:
        return None, 0.0
    limit = length[np.searchsorted(np.cumsum(good), int(max_loss * good.sum()), side="right")]
    # Below the limit, stay half way between the last bad document and the next good one.
    caught = length[(bad > 0) & (length < limit)]
    return grown, float((caught.max() + limit) / 2 if len(caught) else limit)


def _fails(n_words: int, word_chars: int, n_symbols: int, n_dup_lines: int, n_repeat_words: int) -> bool:
    return n_words < 20 or 100 * n_repeat_words > 30 * n_words


def judge(docs: DataFrame, forest: IsolationForest | None, threshold: float) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``path_length`` and ``kept`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.full(len(batch), np.inf)
            if shared.value is not None and len(batch):
                lengths = shared.value.path_lengths(_matrix(batch["features"]))
            failed = batch["base_failed"].to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("doc_id", *COUNTS, "base_failed")], pa.array(lengths), pa.array(~failed & (lengths >= threshold))],
                ["doc_id", *COUNTS, "base_failed", "path_length", "kept"])

    columns = ", ".join(f"{c} long" for c in COUNTS)
    return measured(docs).mapInArrow(run, f"doc_id {kind}, {columns}, base_failed boolean, path_length double, kept boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    # Texts are read once; the numbers found in them serve the forest, its threshold and the verdicts.
    path = new_work_dir(spark, "quality")
    measured(read_table(spark, data_dir, "documents")).write.parquet(path)
    docs = spark.read.parquet(path)
    return judge(docs, *fit_forest(docs, read_table(spark, data_dir, "labels")))
