"""Packed sequences keep every token and every limit, and need no padding."""

import os
import random
import zlib

import numpy as np
import pytest
from starmart.llm.vector_packing import Limits, Packer, Piece, pack_examples, packed_segments


def made_up(seed: int, count: int, longest: int) -> list[Piece]:
    r = np.random.default_rng(seed)
    pieces = []
    for i in range(count):
        size = int(r.integers(1, r.choice([3, longest])))
        loss = np.append(0, np.cumsum(r.random(size) < r.choice([0.0, 0.5, 1.0])))
        pieces.append(Piece(i, size, 0, r.integers(0, 1000, size).astype("<u4"), loss))
    return pieces


@pytest.mark.parametrize("limits", [Limits(64, 64, 64), Limits(64, 3, 64), Limits(100, 5, 17), Limits(8, 1, 1), Limits(1, 1, 1)])
def test_limits_hold_and_every_token_is_there_once(limits):
    pieces = made_up(sum(limits), 400, 300)
    packer = Packer(limits, pool=40)
    sequences = [s for p in pieces for s in packer.add(p)] + list(packer.finish())
    found = {}
    for s in sequences:
        tokens = sum(len(p.ids) for p in s)
        assert tokens == limits.tokens or tokens & (tokens - 1) == 0 and tokens
        assert tokens <= limits.tokens and len(s) <= limits.segments and sum(p.needs()[2] for p in s) <= limits.loss_tokens
        for p in s:
            found.setdefault(p.key, []).append(p)
    for piece in pieces:
        parts = sorted(found[piece.key], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *(len(p.ids) for p in parts)])[:-1].tolist()
        assert np.concatenate([p.ids for p in parts]).tolist() == piece.ids.tolist()


def test_few_examples_are_cut_when_no_limit_binds():
    pieces = made_up(9, 4000, 600)
    packer = Packer(Limits(1024, 1024, 1024))
    sequences = [s for p in pieces for s in packer.add(p)] + list(packer.finish())
    assert sum(map(len, sequences)) <= 4000 + 0.5 * len(sequences)


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_dialogues_keep_their_loss_tokens(spark, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    # Made-up turns; only the answers bear loss.
    rows = [("a", [("What is it?", False), ("A small, red thing.", True)]), ("b", [("Well?", None), (None, True)]), ("a", []), ("c", None)]
    examples = spark.createDataFrame(rows, "id string, parts array<struct<text: string, trained: boolean>>")
    out = pack_examples(examples.coalesce(1), tokenizer_path, Limits(64, 8, 64)).collect()
    ids = {}
    for r in out:
        sequence = np.frombuffer(r["ids"], "<u4")
        for s in r["segments"]:
            ids.setdefault((s["id"], s["tokens"]), []).append((s["start"], sequence[s["offset"]:s["offset"] + s["length"]].tolist(), s["loss_tokens"]))
    for key, parts in rows:
        encoded = [tokenizer.encode(t or "", add_special_tokens=False).ids for t, _ in parts or []]
        expected = [*(i for e in encoded for i in e), 2]
        found = sorted(ids[key, len(expected)])
        assert [i for _, part, _ in found for i in part] == expected
        bearing = sum(len(e) for e, (_, trained) in zip(encoded, parts or [], strict=True) if trained)
        assert sum(n for _, _, n in found) == bearing + bool(parts and parts[-1][1])


def test_documents_are_packed_without_padding(spark, tmp_path, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer, r = Tokenizer.from_file(tokenizer_path), random.Random(4)
    texts = [None, "", "One, two.", *(" ".join(r.choices(["of", "Paris", "naïve", "x7"], k=r.randint(1, 900))) for _ in range(60)), "long " * 20_000]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packed_segments(spark, str(tmp_path)).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        parts = sorted((x["start"], x["length"], x["ids_crc32"]) for x in rows if x["doc_id"] == i)
        assert [s for s, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts)])[:-1].tolist()
        assert all(c == zlib.crc32(ids[s:s + n].tobytes()) for s, n, c in parts)
        assert sum(n for _, n, _ in parts) == len(ids) == {x["doc_tokens"] for x in rows if x["doc_id"] == i}.pop()
    sequences = {}
    for x in rows:
        sequences.setdefault(x["sequence_id"], []).append((x["offset"], x["length"]))
    for parts in sequences.values():
        parts.sort()
        total = sum(n for _, n in parts)
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert total <= 4096 and total & (total - 1) == 0


def test_no_examples(spark, tokenizer_path):
    examples = spark.createDataFrame([], "id int, parts array<struct<text: string, trained: boolean>>")
    assert pack_examples(examples, tokenizer_path).collect() == []
