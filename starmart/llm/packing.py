"""Packing tokenised documents into fixed-length training sequences.

How many pieces there are of each length is all that a packing plan depends on,
and lengths end at the sequence length, so the plan is made on the driver from
that small table whatever the size of the corpus. First the dominance criterion
of Martello and Toth ("Lower bounds and reduction procedures for the bin packing
problem", 1990) fixes small sets of lengths that no other filling can beat; best
fit, longest first, places the rest. Spark then numbers the pieces of each
length and looks up the place that the plan gives to that number.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.texts import slices
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Texts with these go through the tokenizer whole: Python splits words at some of them and it does not,
#: zero bytes separate words below, special tokens are marked by angle brackets, and accents on their own
#: (a dotted capital I gives one) can join a letter before it is put in lower case or only after.
UNUSUAL = re.compile("[\x00\x1c-\x1f<>\u0130\u0300-\u036f]")
#: Marks that the tokenizer takes together; without them, full stops and commas always stand alone.
DOUBLE = re.compile(r"[^\w\s][.,]|_[.,]")


def _split(text: str) -> list[str]:
    """Words of a text in lower case, mostly without the marks after them."""
    # A capital sigma is lowered by itself, as the tokenizer does, not as the end of a word.
    text = text.replace("\u03a3", "\u03c3").lower()
    if not DOUBLE.search(text):
        text = text.replace(". ", " . ").replace(", ", " , ").replace(".\n", " . ")
    return text.split()


class WordEncoder:
    """Token ids of whole texts, for tokenizers whose tokens never cross white space or case.

    Each different word is encoded once and looked up afterwards, which gives
    the same ids several times faster.
    """

    def __init__(self, path: str, max_words: int = 250_000):
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.separator = self._ids("\0")
        if len(self.separator) != 1:
            raise ValueError("the tokenizer needs one token for a zero byte between spaces")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        # The last token of a word of letters is marked as such; other words can have several such tokens.
        letters = [w for w in words if w.isalpha()]
        ids = self._ids(" ".join(letters))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):
            self._keep(letters, ids, np.append(0, ends[:-1])[:len(ends)], ends)
            words = [w for w in words if not w.isalpha()]
        ids = self._ids(" \0 ".join([*words, ""]))
        ends = np.flatnonzero(ids == self.separator[0])
        self._keep(words, ids, np.append(0, ends[:-1] + 1)[:len(ends)], ends)

    def _keep(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts = np.append(self.starts, starts + len(self.pool))
        self.lengths = np.append(self.lengths, ends - starts)
        self.pool = np.append(self.pool, ids)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens; NULL counts as empty."""
        if len(self.known) > self.max_words:
            self._forget()
        whole = [bool(t and UNUSUAL.search(t)) for t in texts]
        words = [[] if w or not t else _split(t) for t, w in zip(texts, whole, strict=True)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = list(chain.from_iterable(words))
        codes = np.fromiter(map(self.known.get, flat, repeat(-1)), np.int64, len(flat))
        if len(new := np.flatnonzero(codes < 0)):
            self._learn(list({flat[i] for i in new}))
            codes[new] = [self.known[flat[i]] for i in new]
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        ids = self.pool[np.repeat(self.starts[codes] - ends + lengths, lengths) + np.arange(lengths.sum())]
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
        for i, text in enumerate(texts):
            yield self._ids(text) if whole[i] else ids[bounds[i]:bounds[i + 1]]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; it keeps its words from task to task."""
    return WordEncoder(path)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document as pieces of at most ``capacity`` ids, ended by id 0.

    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit) and ``row``, which
    numbers the rows of one run. NULL and empty texts give one piece of one id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                doc, piece, start, length, ids = [], [], [], [], []
                for i, tokens in enumerate(encoder.encode(texts[a:b]), a):
                    data = np.append(tokens, np.uint32(END_OF_TEXT)).astype("<u4").tobytes()
                    for p, at in enumerate(range(0, len(data), 4 * capacity)):
                        doc.append(i)
                        piece.append(p)
                        start.append(at // 4)
                        ids.append(data[at:at + 4 * capacity])
                        length.append(len(ids[-1]) // 4)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(range(row, row + len(doc)), pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "row"])
                row += len(doc)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, row long")


class Plan:
    """Where the n-th piece of each length goes: runs of pieces that fill equal places of successive sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.numbers = np.zeros(capacity + 1, np.int64)
        self.runs: list[tuple[int, int, int, int, int]] = []

    def open(self, count: int) -> int:
        """Start ``count`` sequences; returns the first."""
        self.sequences += count
        return self.sequences - count

    def place(self, length: int, count: int, sequence: int, offset: int, each: int = 1) -> None:
        """Put the next ``count`` pieces of ``length`` at ``offset``, ``each`` of them side by side per sequence."""
        self.runs.append((length, int(self.numbers[length]), sequence, offset, each))
        self.numbers[length] += count

    def lookup(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of pieces given by length and number."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        at = np.searchsorted(runs[:, 0] << 48 | runs[:, 1], length << 48 | number, side="right") - 1
        _, first, sequence, offset, each = runs[at].T
        return sequence + (number - first) // each, offset + (number - first) % each * length


def _dominant_set(counts: np.ndarray, length: int, capacity: int) -> list[int] | None:
    """Lengths that share a sequence with ``length`` at least as well as any others could, if that is provable."""
    counts[length] -= 1
    try:
        rest = capacity - length
        fitting = np.flatnonzero(counts[:rest + 1])
        if not len(fitting):
            return []
        best = int(fitting[-1])
        if best == rest:
            return [best]
        # The smallest three, counting repeats, tell how many more can fit at all.
        low = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3]
        if len(low) < 2 or low[0] + low[1] > rest:
            return [best]
        if len(low) == 3 and low.sum() <= rest:
            return None
        pairs = rest - fitting
        second = fitting[np.searchsorted(fitting, pairs, side="right") - 1]
        valid = (pairs >= fitting[0]) & ((second != fitting) | (counts[fitting] > 1))
        sums = np.where(valid, fitting + second, 0)
        if best >= sums.max():
            return [best]
        with_best = int(second[-1]) if valid[-1] else 0
        if not with_best:
            return None
        # Best with its partner wins unless two pieces, both longer than that partner, also fit together.
        longer = fitting[fitting > with_best]
        two = np.repeat(longer[:2], np.minimum(counts[longer[:2]], 2))[:2]
        return [best, with_best] if len(two) < 2 or two.sum() > rest else None
    finally:
        counts[length] += 1


def plan_packing(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Plan sequences for ``lengths`` (length to number of pieces): dominance first, then best fit."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        counts[length] += count
    plan = Plan(capacity)
    for length in range(capacity, 0, -1):
        while counts[length] and (others := _dominant_set(counts, length, capacity)) is not None:
            members = [length, *others]
            times = min(int(counts[m]) // members.count(m) for m in members)
            sequence, offset = plan.open(times), 0
            for m in members:
                plan.place(m, times, sequence, offset)
                counts[m] -= times
                offset += m

    spaces: list[int] = []  # room left in open sequences, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}

    def keep(room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in open_runs:
                insort(spaces, room)
                open_runs[room] = []
            open_runs[room].append((sequence, count))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                room = spaces[at]
                sequence, count = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], spaces[at]
            else:
                room, count = capacity, -(-left // (capacity // length))
                sequence = plan.open(count)
            each = min(left, room // length)
            used = min(count, left // each)
            plan.place(length, used * each, sequence, capacity - room, each)
            keep(room - each * length, sequence, used)
            keep(room, sequence + used, count - used)
            left -= used * each
    return plan


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``length`` and a unique ``row``.

    Pieces of one length are numbered in hash buckets, so a length that most
    pieces share is still numbered by many tasks.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(plan_packing(lengths, capacity))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("row")
    numbered = (bucketed.withColumn("number", F.row_number().over(within) - 1)
                .join(starts, ["length", "bucket"]).withColumn("number", F.col("first") + F.col("number")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.lookup(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return numbered.select(*pieces.columns, place("length", "number").alias("place")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Tokenise ``docs`` into a stored table of pieces and pack them.

    Returns ``(pieces, places)``. ``pieces`` holds the ids; ``places`` has one
    row per piece with its sequence and offset. Both share the column ``row``.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "tokens")
    tokenize_pieces(docs, tokenizer_path, capacity).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    places = assign_sequences(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "row"), capacity)
    return pieces, places


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The finished sequences: ``sequence_id`` and its ``ids`` in order, at most one sequence length each."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (places.select("row", "sequence_id", "offset").join(pieces.select("row", "ids"), "row")
            .groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts.ids, X'', (a, b) -> a || b)").alias("ids")))


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all pieces of ``docs``, with the CRC-32 of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path)[1].drop("row")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"))
