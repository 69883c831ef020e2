"""Removal of passages that documents share, by content-defined chunks of lines.

Texts are read as lines: their sentences, with long ones split further. One is
split after the word whose hash is smallest in a run of ``LINE_WORDS`` words, so a
passage is split alike wherever it stands, punctuated or not. A rolling hash over
two neighbouring line hashes is smallest somewhere in every run of ``WINDOW``
lines; cutting there gives chunks, and every passage of more than twice that many
lines holds a whole chunk.

Chunks that several documents have, with the lines behind them up to
``SEED_WORDS`` words, are looked up in the first document that has them. There the
texts themselves are compared, character by character, as far as they agree to
both sides. Only what passes this comparison is cut: the first document keeps a
passage; later ones lose it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import fresh_name, record_batches, slices
from starmart.operators.joins import split_join
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

WINDOW = 3
#: Words in a line at most. With 6, any 40 words have the 7 lines that always hold a whole chunk.
LINE_WORDS = 6
#: Words that a chunk is filled up to before it is looked up. Short phrases would lead to too many documents.
SEED_WORDS = 12
#: Bits in a bitmap for each hash in it, and the largest bitmap (as a power of two): 128 MB.
FILTER_SHARE, MOST_FILTER_BITS = 16, 30
#: Parts into which the documents that share a source are split at most.
PARTS = 64
#: Characters in the unit that says how much text around a seed is compared.
BLOCK = 64
#: Characters read at once; their arrays should fit into a processor's cache.
SLICE = 250_000
MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD1342543DE82EF95)
#: White space and the ends of sentences, by code point; the last entry stands for all higher ones.
SPACE = np.array([chr(c).isspace() for c in range(0x3001)] + [False])
SENTENCE_END = np.isin(np.arange(len(SPACE)), [ord(c) for c in ".;:!?\u0589\u061b\u061f\u06d4\u0964\u0965\u1362"])


def line_words(min_words: int) -> int:
    """The longest lines, in words, with which ``min_words`` words always hold a whole chunk."""
    return max(1, min(LINE_WORDS, (min_words - 1) // (2 * WINDOW)))


def _lowest(values: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Where ``values`` are smallest in each run of ``size`` that has one owner."""
    if len(values) < size:
        return np.zeros(0, np.int64)
    lowest = np.argmin(np.lib.stride_tricks.sliding_window_view(values, size), axis=1)
    return (lowest + np.arange(len(lowest)))[owner[:len(lowest)] == owner[size - 1:]]


class Lines(NamedTuple):
    """The lines of several texts, one after the other."""

    owner: np.ndarray  # number of the text
    start: np.ndarray  # first character, counted in that text
    words: np.ndarray  # number of words
    hash: np.ndarray  # of its words, whatever white space is between them


def find_lines(texts: list[str | None], most_words: int = LINE_WORDS) -> Lines:
    """Cut ``texts`` into lines; texts without words have none."""
    sizes = np.array([len(t or "") for t in texts], np.int64)
    chars = np.frombuffer("".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    space = np.take(SPACE, chars, mode="clip")
    text_starts = np.cumsum(sizes) - sizes
    opens = np.append(True, space[:-1])[:len(chars)]
    opens[text_starts[sizes > 0]] = True
    starts = np.flatnonzero(opens & ~space)
    if not len(starts):
        return Lines(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    # The hash of a word adds up its characters, each times an odd number that grows with its place in the word.
    codes = (chars + np.uint64(1)) * ~space
    odd = np.uint64(2) * starts.astype(np.uint64) - np.uint64(1)
    hashes = MIX * (np.uint64(2) * np.add.reduceat(codes * np.arange(len(chars), dtype=np.uint64), starts)
                    - odd * np.add.reduceat(codes, starts))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    hashes ^= hashes >> np.uint64(29)
    # A sentence ends at a line break, at punctuation before white space, and with its text.
    text_of = np.searchsorted(text_starts, starts, side="right")
    last = np.append(text_of[1:] != text_of[:-1], True)
    word_ends = np.flatnonzero(space[1:] & ~space[:-1])
    closing = word_ends[np.take(SENTENCE_END, chars[word_ends], mode="clip")]
    for closes in (closing, np.flatnonzero(chars == 10)):
        last[np.searchsorted(starts, closes[closes >= starts[0]], side="right") - 1] = True
    sentence = np.cumsum(last) - last
    last[_lowest(hashes, sentence, most_words)] = True
    ends = np.flatnonzero(last) + 1
    first = np.append(0, ends[:-1])
    owner = text_of[first] - 1
    return Lines(owner, starts[first] - text_starts[owner], ends - first, _sequence_hashes(hashes, first, ends))


def _sequence_hashes(items: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``items[first:end]`` for each pair; equal sequences have equal hashes wherever they stand."""
    powers = np.cumprod(np.full(len(items), STEP))
    sums = np.append(np.uint64(0), np.cumsum(items * powers))
    # Dividing by the power at the start moves every sequence to the same place.
    back = np.cumprod(np.full(len(items), np.uint64(pow(int(STEP), -1, 1 << 64))))
    mixed = (sums[end] - sums[first]) * back[first]
    return (mixed ^ (mixed >> np.uint64(31))) * MIX


def find_chunks(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """The first line of each chunk and the line after it. The last line of a text ends a chunk."""
    size = len(lines.owner)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.append(True, lines.owner[1:] != lines.owner[:-1])
    previous = np.where(begins, np.uint64(0), np.roll(lines.hash, 1))
    rolling = lines.hash * MIX + previous * np.uint64(3)
    rolling ^= rolling >> np.uint64(29)
    cut = np.append(begins[1:], True)  # after this line
    cut[_lowest(rolling, lines.owner, WINDOW)] = True
    ends = np.flatnonzero(cut) + 1
    return np.append(0, ends[:-1]), ends


def find_seeds(texts: list[str | None], min_words: int = 40) -> tuple[np.ndarray, ...]:
    """Chunks filled up with lines to ``SEED_WORDS`` words, as five columns.

    They are the number of the text and of the chunk, the first character, the
    hash, and within how many blocks of ``BLOCK`` characters ``min_words`` words lie
    before the start and behind the end.
    """
    lines = find_lines(texts, line_words(min_words))
    first, end = find_chunks(lines)
    words = np.append(0, np.cumsum(lines.words))
    end = np.maximum(end, np.searchsorted(words, words[first] + SEED_WORDS))
    text_end = np.searchsorted(lines.owner, lines.owner[first], side="right")
    whole = np.flatnonzero(end <= text_end)
    first, end, text_end = first[whole], end[whole], text_end[whole]
    owner, start = lines.owner[first], lines.start[first]
    before = np.maximum(np.searchsorted(words, words[first] - min_words, side="right") - 1, np.searchsorted(lines.owner, owner))
    behind = np.searchsorted(words, words[end] + min_words)
    sizes = np.array([len(t or "") for t in texts], np.int64)
    high = np.where(behind < text_end, np.append(lines.start, 0)[np.minimum(behind, len(lines.start))], sizes[owner])
    reach = np.maximum(start - lines.start[before], high - start) // BLOCK + 1
    return owner, whole, start, _sequence_hashes(lines.hash, first, end), reach


def _seed_rows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, keys = batch["text"].to_pylist(), batch["key"].to_numpy()
        for a, b in slices(texts, SLICE):
            owner, number, start, hashes, reach = find_seeds(texts[a:b], min_words)
            yield from record_batches({"hash": (hashes.view(np.int64), pa.int64()), "key": (keys[a + owner], pa.int64()),
                                       "number": (number, pa.int32()), "start": (start, pa.int32()), "reach": (reach, pa.int32())})


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """A bit for each stored ``hash``, in words of 64; hashes with equal first bits share one.

    The bitmap grows with the number of hashes up to a fixed size. It only saves
    work: beyond that size more rows pass it, and results stay the same.
    """
    bits = min(MOST_FILTER_BITS, max(16, (hashes.count() * FILTER_SHARE).bit_length()))
    words = (hashes.select(F.shiftrightunsigned("hash", 64 - bits).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` have their bit set; all that were put in do."""
    bit = hashes >> np.uint64(64 - 6 - (len(bitmap).bit_length() - 1))
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def probably_in(hashes: DataFrame) -> Callable[[str], Column]:
    """A test for whole numbers that is true for all stored ``hashes`` and hardly any others."""
    bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap_of(hashes))

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap.value, values.to_numpy(np.int64).view(np.uint64)))

    return test


def shared_seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """``(key, source, at, low, high)``: texts with seeds that an earlier text, ``source``, also has.

    ``at`` lists where a row of shared seeds starts in the text and in the source.
    The characters from ``low`` to ``high`` of the source are enough to compare, as
    what lies farther away has seeds of its own.
    """
    seeds = _stored(texts.mapInArrow(lambda batches: _seed_rows(batches, min_words),
                                     "hash long, key long, number int, start int, reach int"), "seeds")
    repeated = probably_in(_stored(seeds.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated"))
    shared = _stored(seeds.where(repeated("hash")), "shared")
    # Stored, so that a passage which very many documents have can be split among tasks in the join.
    first = _stored(shared.groupBy("hash").agg(F.min(F.struct("key", "start")).alias("first"), F.max("key").alias("last"))
                    .where("first.key < last").select("hash", F.col("first.key").alias("source"), F.col("first.start").alias("there")),
                    "first-seeds")
    reach = F.col("reach") * BLOCK
    pairs = (shared.join(first, "hash").where("key > source").groupBy("key", "source")
             .agg(F.sort_array(F.collect_set(F.struct("number", "start", "there"))).alias("at"),
                  F.greatest(F.min(F.col("there") - reach), F.lit(0)).alias("low"), F.max(F.col("there") + reach).alias("high")))
    # Where neighbouring seeds agree, the comparison from the first one covers the others.
    begins = F.filter("at", lambda x, i: (i == 0) | (F.col("at")[F.greatest(i - 1, F.lit(0))]["number"] + 1 != x["number"])
                      | (F.col("at")[F.greatest(i - 1, F.lit(0))]["there"] - F.col("at")[F.greatest(i - 1, F.lit(0))]["start"]
                         != x["there"] - x["start"]))
    return pairs.withColumn("at", begins)


def _agreement(a: str, i: int, b: str, j: int, step: int) -> int:
    """How many characters agree from ``a[i]`` and ``b[j]`` on (``step`` 1), or before them (``step`` -1)."""
    room = min(len(a) - i, len(b) - j) if step > 0 else min(i, j)
    found, size = 0, 256
    while size and found < room:
        size = min(size, room - found)
        at = found if step > 0 else -found - size
        if a[i + at:i + at + size] == b[j + at:j + at + size]:
            found += size
            size *= 2
        else:
            size //= 2
    return found


def _passages(text: str, source: str, low: int, at: list[dict]) -> Iterator[tuple[int, int]]:
    """Ranges of ``text`` whose words stand in ``source`` too, a part of a document from character ``low`` on."""
    done: dict[int, int] = {}  # for each shift, how far the texts were compared

    def whole_word(i: int, j: int) -> bool:
        """Whether ``text[i]`` and ``source[j]`` both lie between words. A source ends with white space unless it was cut off."""
        own = i in (0, len(text)) or text[i - 1].isspace() or text[i].isspace()
        return own and (j == low == 0 or source[max(j - 1, 0)].isspace() or j < len(source) and source[j].isspace())

    for start, there in sorted((x["start"], x["there"] - low) for x in at):
        if start < done.get(there - start, 0) or text[start:start + 1] != source[there:there + 1]:
            continue
        first = start - _agreement(text, start, source, there, -1)
        last = start + _agreement(text, start, source, there, 1)
        done[there - start] = last + 1
        if not whole_word(first, first + there - start):
            while first < last and not text[first].isspace():
                first += 1
        while first < last and text[first].isspace():
            first += 1
        if not whole_word(last, last + there - start):
            while last > first and not text[last - 1].isspace():
                last -= 1
        if first < last:
            yield first, last


def _cut(text: str, matches: list[dict], min_words: int) -> str:
    """``text`` without the passages of at least ``min_words`` words that its sources have, joined where they touch."""
    joined: list[list[int]] = []
    for s, e in sorted(x for m in matches for x in _passages(text, m["part"], m["low"], m["at"]) if len(text[x[0]:x[1]].split()) >= min_words):
        if joined and s <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], e)
        else:
            joined.append([s, e])
    kept, at = [], 0
    for s, e in joined:
        kept.append(text[at:s])
        at = e
    return "".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """``docs`` with shared passages of ``min_words`` or more words cut from all but one document.

    All rows and columns stay; only ``text`` changes. Of the documents with a
    passage, the one that keeps it is chosen by a hash of ``doc_id`` and text,
    so one copy of a document keeps all of it and the others become empty. Rows
    with equal ``doc_id`` and text are one document and change alike. NULL and
    empty texts stay as they are.
    """
    key, matches = fresh_name(docs, "key"), fresh_name(docs, "matches")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    texts = keyed.where("text IS NOT NULL").select(F.col(key).alias("key"), "text")
    pairs = _stored(shared_seeds(texts, min_words), "shared-seeds")
    # Most documents share nothing; they neither travel nor wait.
    is_source, is_copy = (probably_in(_stored(pairs.select(F.col(c).alias("hash")).distinct(), c)) for c in ("source", "key"))

    @F.pandas_udf("string")
    def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in parts:
            yield pd.Series([t if m is None else _cut(t, m, min_words) for t, m in zip(texts, found, strict=True)], dtype=object)

    sources = texts.where(is_source("key")).dropDuplicates(["key"]).select(F.col("key").alias("source"), F.col("text").alias("whole"))
    part = F.substring(F.concat("whole", F.lit("\n")), F.col("low") + 1, F.col("high") - F.col("low"))
    found = (split_join(pairs, sources, "source", F.pmod(F.xxhash64("key"), F.lit(PARTS)))
             .groupBy(F.col("key").alias(key)).agg(F.collect_list(F.struct("low", "at", part.alias("part"))).alias(matches)))
    shares = fresh_name(docs, "shares")
    flagged = keyed.withColumn(shares, is_copy(key))
    changed = flagged.where(F.col(shares)).join(found, key, "left").withColumn("text", cut("text", matches))
    return changed.select(*docs.columns).union(flagged.where(~F.col(shares)).select(*docs.columns))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with passages that several documents share kept in one of them only."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
