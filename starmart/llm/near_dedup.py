"""Near-duplicate documents by consistent weighted sampling of their shingles.

A document is the set of its five-word shingles, weighted by how often they
stand in it and how rare they are in the corpus (TF-IDF). Improved consistent
weighted sampling (Ioffe, ICDM 2010) picks one shingle per hash function so that
two documents agree with a probability equal to their weighted Jaccard
similarity. Three agreeing picks in a row, a band, make documents candidates.
Picks with equal weights do the same for the plain Jaccard similarity, so copies
that differ only in rare words meet too.

Candidates are never paired with each other inside a band: each meets the most
central document of its group. Those that do not resemble it form smaller groups
with a centre of their own, until none is left. The links found are then
verified on the texts, and connected documents form a class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import fresh_name
from starmart.operators.graph import connected_components
from starmart.operators.joins import split_join
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
BANDS, ROWS = 8, 3
SAMPLES = BANDS * ROWS
#: Documents are counted per bucket of shingles: a table of fixed size for any corpus.
BUCKET_BITS = 18
#: Picks that must agree for a link to be worth verifying; at similarity 0.8, 19 of 24 do on average.
LEAST_AGREEING = 12
#: Parts of a class that are given its id apart from each other.
CLASS_PARTS = 256
ODD = np.uint64(0x9E3779B97F4A7C15)

_rng = np.random.default_rng(20240501)
_POOL = 1 << 16
_R = _rng.gamma(2, 1, _POOL).astype(np.float32)
_BETA = _rng.random(_POOL).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, _POOL)).astype(np.float32)
_FACTORS = _rng.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the next text."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()  # one for each worker process, kept from task to task


class Shingles:
    """Weighted shingles of texts."""

    def __init__(self, idf: np.ndarray | None = None):
        self.idf = idf

    def counted(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Different shingles, ascending, and how often each occurs. Shorter texts are one shingle."""
        words = WORD.findall((text or "").lower())
        hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
        if not words:
            return hashes, np.zeros(0, np.int64)
        size = min(SHINGLE_WORDS, len(words))
        rolled = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            rolled = (rolled ^ (rolled >> np.uint64(32))) * ODD + hashes[i:i + len(rolled)]
        return np.unique((rolled ^ (rolled >> np.uint64(29))) * ODD, return_counts=True)

    def weighted(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = self.counted(text)
        return shingles, counts * self.idf[(shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]


def sample(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The picks of all hash functions for one weighted set, as 64-bit numbers."""
    best, pick = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(shingles), 4096):  # long texts in parts, so that memory stays flat
        part = shingles[at:at + 4096, None]
        draw = ((part * _FACTORS) >> np.uint64(48)).astype(np.int64)
        r, beta = _R[draw], _BETA[draw]
        t = np.floor(np.log(weights[at:at + 4096, None].astype(np.float32)) / r + beta)
        a = _LOG_C[draw] - r * (t - beta + 1)
        first = np.argmin(a, axis=0)
        columns = np.arange(SAMPLES)
        better = a[first, columns] < best
        chosen = part[first, 0] ^ (t[first, columns].astype(np.int64).view(np.uint64) * ODD)
        pick[better], best[better] = chosen[better], a[first, columns][better]
    return pick


def sample_plain(shingles: np.ndarray) -> np.ndarray:
    """The picks of all hash functions for a set whose shingles weigh the same (MinHash)."""
    pick = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        pick = np.minimum(pick, (shingles[at:at + 4096, None] * _FACTORS).min(axis=0))
    return pick


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over joint weight of two weighted sets of sorted shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1e-12))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity, or the plain one of the shingles where that is higher."""
    return max(weighted_jaccard(a, b), weighted_jaccard((a[0], np.ones(len(a[0]))), (b[0], np.ones(len(b[0])))))


def shingle_idf(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency for each bucket of shingles, counted over the different texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts, total = Shingles(), np.zeros(1 << BUCKET_BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles.counted(text.as_py())[0] >> np.uint64(64 - BUCKET_BITS)
                counts[found.astype(np.int64)] += 1  # repeated buckets of one text count once
                total += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], total))],
                                         ["bucket", "n"])

    rows = docs.select("key", "text").dropDuplicates(["key"]).select("text").mapInArrow(count, "bucket long, n long")
    rows = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = rows["bucket"].to_numpy(), rows["n"].to_numpy()
    total = max(1, int(n[bucket < 0].sum()))
    frequency = np.ones(1 << BUCKET_BITS)
    frequency[bucket[bucket >= 0]] = n[bucket >= 0]
    return np.log1p(total / frequency)


def _signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shared.value)
        for batch in batches:
            picks, plain = [], []
            for text in batch["text"]:
                found = shingles.weighted(text.as_py())
                picks.append(sample(*found).view(np.int64) if len(found[0]) else None)
                plain.append(sample_plain(found[0]).view(np.int64) if len(found[0]) else None)
            yield pa.RecordBatch.from_arrays([batch["key"], *(pa.array(x, pa.list_(pa.int64())) for x in (picks, plain))],
                                             ["key", "picks", "plain"])

    return docs.select("key", "text").mapInArrow(sign, "key long, picks array<long>, plain array<long>")


def candidate_links(signed: DataFrame) -> DataFrame:
    """``(src, dst)``: documents that share a band, each with a centre of its group.

    ``signed`` has one row per different text: ``key`` and ``picks``.
    """
    band = [F.xxhash64(F.lit(b), *[F.col("picks")[ROWS * b + r] for r in range(ROWS)]) for b in range(BANDS)]
    signed = signed.where("picks is not null").withColumn("bands", F.array(*band))
    rows = signed.select("key", F.posexplode("bands").alias("band", "bucket"))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(sizes, "bucket").withColumn("n", F.log("n"))
    central = rows.groupBy("key").agg(F.sum("n").alias("central"))
    rows = rows.drop("n").join(central.join(signed, "key"), "key").checkpoint()  # picks travel only where a band is shared
    links = None
    for step in range(1, BANDS + 1):
        centre = rows.groupBy("bucket").agg(
            F.max_by(F.struct("key", "picks"), F.struct("central", "key")).alias("centre"),
            F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "centre")
        met = rows.join(centre, "bucket").where(F.col("key") != F.col("centre.key"))
        agreeing = F.aggregate(F.zip_with("picks", "centre.picks", lambda a, b: (a == b).cast("int")), F.lit(0),
                               lambda n, x: n + x)
        met = met.withColumn("alike", agreeing >= LEAST_AGREEING).checkpoint()
        found = met.where("alike").select(F.col("key").alias("src"), F.col("centre.key").alias("dst"))
        links = found if links is None else links.union(found)
        # The rest meets again in groups that share one more band; with all bands shared, all agree.
        further = F.xxhash64("bucket", F.get("bands", (F.col("band") + step) % BANDS))
        rows = met.where("not alike").withColumn("bucket", further).select(
            "bucket", "key", "picks", "bands", "band", "central")
        if rows.isEmpty():
            break
    return links.distinct()


def _verified(docs: DataFrame, links: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The links whose texts have a weighted Jaccard similarity of ``threshold`` or more."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(idf)
    linked = links.select(F.col("src").alias("key")).union(links.select("dst")).distinct()
    one = docs.groupBy("key").agg(F.min("id").alias("id")).join(linked, "key")
    path = new_work_dir(spark, "linked-texts")
    docs.join(one, ["key", "id"]).select("key", "text").write.parquet(path)
    texts = spark.read.parquet(path)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, centres = Shingles(shared.value), {}
        for batch in batches:
            alike = []
            for dst, a, b in zip(batch["dst"].to_pylist(), batch["a"], batch["b"], strict=True):
                if dst not in centres:
                    if len(centres) >= 32:
                        centres.clear()
                    centres[dst] = shingles.weighted(b.as_py())
                alike.append(similarity(shingles.weighted(a.as_py()), centres[dst]) >= threshold)
            yield pa.RecordBatch.from_arrays([batch["src"], batch["dst"]], ["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    pairs = (links.join(texts.select(F.col("key").alias("src"), F.col("text").alias("a")), "src")
             .join(texts.select(F.col("key").alias("dst"), F.col("text").alias("b")), "dst"))
    return pairs.select("src", "dst", "a", "b").mapInArrow(compare, "src long, dst long").distinct()


def _classified(docs: DataFrame, threshold: float) -> DataFrame:
    """``(doc_id, key, class_key)`` for every row of ``docs``."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"key": F.xxhash64("text"), "id": F.coalesce(F.col("doc_id").cast("string"), F.lit(""))})
    idf = shingle_idf(keyed)
    path = new_work_dir(spark, "signatures")
    _signatures(keyed, idf).write.parquet(path)
    signed = spark.read.parquet(path).groupBy("key").agg(
        F.first("picks").alias("picks"), F.first("plain").alias("plain"))
    links = candidate_links(signed.select("key", "picks")).union(candidate_links(signed.select("key", F.col("plain").alias("picks"))))
    links = links.distinct().checkpoint()
    edges = _verified(keyed, links, idf, threshold).checkpoint()
    classes = connected_components(edges.select(F.col("src").alias("id")).union(edges.select("dst")), edges)
    ids = keyed.select("doc_id", "key").join(classes.select(F.col("id").alias("key"), "component"), "key", "left")
    return ids.select("doc_id", "key", F.coalesce("component", "key").alias("class_key"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, key, class_key, class_id)`` for every row of ``docs``: documents of one class are near copies.

    ``class_id`` is the smallest ``doc_id`` of the class, ``key`` a hash of the
    text and ``class_key`` the smallest ``key`` of the class. Equal texts are
    always one class; NULL counts as the empty text. Rows with a NULL ``doc_id``
    take part too.
    """
    ids = _classified(docs, threshold).checkpoint()
    smallest = ids.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    # A class may hold a large share of all rows, so each is joined in parts.
    return split_join(ids, smallest, "class_key", F.pmod(F.xxhash64("doc_id", "key"), F.lit(CLASS_PARTS)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all its columns.

    The row with the smallest ``doc_id`` stays (then the smallest hash of the text).
    """
    key, same = fresh_name(docs, "key"), fresh_name(docs, "same_id")
    kept = (_classified(docs, threshold).groupBy("class_key")
            .agg(F.min(F.struct("doc_id", "key")).alias("kept")).select("kept.*"))
    kept = kept.select(F.col("key").alias(key), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(same))
    keyed = docs.withColumns({key: F.xxhash64(F.coalesce("text", F.lit(""))),
                              same: F.coalesce(F.col("doc_id").cast("string"), F.lit(""))})
    # Both columns are the join's key, so many copies of one text are spread out and repeated rows meet.
    return keyed.join(kept, [key, same]).dropDuplicates([key, same]).select(*docs.columns)
