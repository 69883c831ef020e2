"""Packing of instruction data into sequences under several limits at once.

A training sequence may hold so many tokens, so many examples and so many tokens
that bear loss. Examples wait in a pool; the next one to enter a sequence is
that with the largest dot product of its needs and the room left, among those
that fit (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin
Packing", 2011). Where none fits, one is cut to fill the rest. A sequence that a
limit closes early, or the last one, ends at a power of two, a length for which
no padding is needed; what is beyond goes back to the pool.

Every task packs the rows it reads, with a pool of fixed size, so nothing is
shuffled and memory does not grow with the data.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.packing import WordEncoder
from starmart.llm.texts import slices
from starmart.sources.tables import read_table

END = 2
#: Pieces that wait in the pool of a task.
POOL = 512
#: Sequences that leave a task together.
SEQUENCES = 128


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """The encoder of this worker process; it keeps its words from task to task."""
    return WordEncoder(path, max_words=400_000)


class Limits(NamedTuple):
    """What one sequence may hold at most."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """A part of an example: its ids, and for each of them and the end how many tokens before it bear loss."""

    key: Any
    whole: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(self.loss[-1] - self.loss[0])

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:at], loss=self.loss[:at + 1]),
                self._replace(start=self.start + at, ids=self.ids[at:], loss=self.loss[at:]))

    def prefix(self, room: np.ndarray) -> int:
        """How many of its first tokens fit."""
        return min(int(room[0]), int(np.searchsorted(self.loss, self.loss[0] + room[2], side="right")) - 1) if room[1] else 0


class Packer:
    """Fills one sequence after another from a pool of pieces."""

    def __init__(self, limits: Limits, pool: int = POOL):
        if min(limits) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits, self.size = np.array(limits, np.int64), pool
        self.needs = np.zeros((0, 3), np.int64)
        self.pieces: list[Piece] = []

    def _put(self, pieces: list[Piece]) -> None:
        if pieces := [p for p in pieces if len(p.ids)]:
            self.pieces += pieces
            self.needs = np.append(self.needs, [p.needs() for p in pieces], axis=0)

    def _take(self, i: int) -> Piece:
        """Remove piece ``i``; the last one takes its place."""
        piece, last = self.pieces[i], self.pieces.pop()
        if i < len(self.pieces):
            self.pieces[i], self.needs[i] = last, self.needs[-1]
        self.needs = self.needs[:-1]
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Let a piece wait; yields the sequences that are finished to make room for it."""
        while len(piece.ids):
            head, piece = piece.split(piece.prefix(self.limits))
            if len(head.ids) == self.limits[0]:
                yield [head]
                continue
            self._put([head])
            if len(self.pieces) > self.size:
                yield self.fill()

    def fill(self) -> list[Piece]:
        """The next sequence."""
        chosen: list[Piece] = []
        room = self.limits.copy()
        weights = self.needs.mean(axis=0) / self.limits ** 2
        while self.pieces and room[0] and room[1]:
            match = self.needs @ (weights * room)
            fits = (self.needs <= room).all(axis=1)
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, match, -1.0))))
            else:
                i = int(np.argmax(match))
                if not (at := self.pieces[i].prefix(room)):
                    break
                piece, rest = self._take(i).split(at)
                self._put([rest])
            chosen.append(piece)
            room -= piece.needs()
        return chosen if not room[0] else self._shortened(chosen)

    def _shortened(self, chosen: list[Piece]) -> list[Piece]:
        """``chosen`` up to the largest power of two; the pool gets the rest."""
        total = sum(len(p.ids) for p in chosen)
        beyond = total - (1 << total.bit_length() - 1)
        while beyond:
            piece = chosen.pop()
            kept, rest = piece.split(max(0, len(piece.ids) - beyond))
            beyond -= len(rest.ids)
            self._put([rest])
            chosen += [kept] if len(kept.ids) else []
        return chosen

    def finish(self) -> Iterator[list[Piece]]:
        """Sequences with all that still waits."""
        while self.pieces:
            yield self.fill()


def _examples(batch: pa.RecordBatch, encoder: WordEncoder) -> Iterator[Piece]:
    """The tokenised examples of a batch, each ended by ``END``."""
    parts = batch["parts"]
    counts = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False)
    flat = parts.flatten()
    texts, trained = pc.struct_field(flat, 0).to_pylist(), pc.fill_null(pc.struct_field(flat, 1), False).to_pylist()
    encoded = (ids for a, b in slices(texts) for ids in encoder.encode(texts[a:b]))
    at = 0
    for key, count in zip(batch["id"].to_pylist(), counts.tolist(), strict=True):
        ids = [next(encoded) for _ in range(count)]
        bears = trained[at:at + count]
        at += count
        joined = np.concatenate([*ids, [END]]).astype("<u4")
        loss = np.repeat([*bears, bears[-1] if bears else False], [*map(len, ids), 1])
        yield Piece(key, len(joined), 0, joined, np.append(0, np.cumsum(loss)).astype(np.int32))


def pack_examples(examples: DataFrame, tokenizer_path: str, limits: Limits = Limits()) -> DataFrame:
    """Training sequences of ``examples``, one row each.

    ``examples`` has ``id`` and ``parts``, an array of ``text`` and ``trained``
    (whether its tokens bear loss) in this order, such as the turns of a dialogue. An example is
    the ids of its parts and one end id, which counts with the last part. NULL
    texts count as empty, a NULL ``trained`` as false, and an example without
    parts is its end id alone. Repeated ids and rows are packed each for itself.

    ``sequence_id`` differs between all sequences of a run. ``ids`` are
    little-endian unsigned 32-bit numbers. ``segments`` tells which example lies
    where: ``id``, ``start`` and ``length`` in it, ``tokens`` of the whole example,
    ``loss_tokens`` and ``offset`` in the sequence. A retried task reads its rows
    anew: write the result before using it twice, unless ``examples`` are stored.
    """
    kind = examples.schema["id"].dataType.simpleString()
    schema = (f"sequence_id long, ids binary, segments array<struct<id: {kind}, start: bigint, length: bigint, "
              "tokens: bigint, loss_tokens: bigint, offset: bigint>>")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(tokenizer_path), Packer(limits)
        number = TaskContext.get().partitionId() << 40
        ready: list[list[Piece]] = []
        key_type = pa.null()

        def rows() -> pa.RecordBatch:
            nonlocal number, ready
            pieces = [p for s in ready for p in s]
            lengths = np.array([len(p.ids) for p in pieces], np.int64)
            ends = np.cumsum([len(s) for s in ready])
            before = np.cumsum(lengths) - lengths
            offsets = before - np.repeat(before[ends - np.diff(ends, prepend=0)], np.diff(ends, prepend=0))
            fields = {"id": pa.array([p.key for p in pieces], key_type), "start": [p.start for p in pieces], "length": lengths,
                      "tokens": [p.whole for p in pieces], "loss_tokens": [p.needs()[2] for p in pieces], "offset": offsets}
            segments = pa.StructArray.from_arrays(
                [v if k == "id" else pa.array(v, pa.int64()) for k, v in fields.items()], list(fields))
            out = pa.RecordBatch.from_arrays(
                [pa.array(range(number, number + len(ready)), pa.int64()),
                 pa.array([b"".join(p.ids.tobytes() for p in s) for s in ready], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), segments)],
                ["sequence_id", "ids", "segments"])
            number, ready = number + len(ready), []
            return out

        for batch in batches:
            key_type = batch["id"].type
            for piece in _examples(batch, encoder):
                for sequence in packer.add(piece):
                    ready.append(sequence)
                    if len(ready) >= SEQUENCES:
                        yield rows()
        for sequence in packer.finish():
            ready.append(sequence)
            if len(ready) >= SEQUENCES:
                yield rows()
        if ready:
            yield rows()

    return examples.select("id", "parts").mapInArrow(pack, schema)


def packed_segments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each part of each document lies in sequences of 4096 tokens, with the CRC-32 of its ids.

    Documents are plain text, so all their tokens bear loss.
    """
    part = F.struct(F.col("text"), F.lit(True).alias("trained"))
    examples = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), F.array(part).alias("parts"))
    packed = pack_examples(examples, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    digests = F.transform("segments", lambda s: F.crc32(F.substring(F.col("ids"), s["offset"] * 4 + 1, s["length"] * 4)))
    rows = packed.select("sequence_id", F.explode(F.arrays_zip("segments", digests.alias("ids_crc32"))).alias("at"))
    return rows.select(F.col("at.segments.id").alias("doc_id"), "at.segments.start", "at.segments.length", "at.ids_crc32",
                       F.col("at.segments.tokens").alias("doc_tokens"), "sequence_id", "at.segments.offset")
