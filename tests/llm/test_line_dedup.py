"""Shared passages are cut from all documents but one, wherever they stand."""

import random

import numpy as np
import pytest
from starmart.llm.line_dedup import find_chunks, find_lines, find_seeds, remove_repeated_passages


def made_up_text(seed: int, lines: int) -> str:
    """Invented lines of eight words."""
    r = random.Random(seed)
    return "".join(" ".join("".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(8)) + ".\n" for _ in range(lines))


def test_lines_make_up_the_text_and_chunks_do_not_depend_on_neighbours():
    texts = [made_up_text(i, n) for i, n in enumerate((1, 2, 3, 20, 0, 7))]
    lines = find_lines(texts)
    first, end = find_chunks(lines)
    owner, _, start, hashes, reach = find_seeds(texts)
    for i, text in enumerate(texts):
        own = lines.owner == i
        at = [*lines.start[own].tolist(), len(text)]
        parts = [text[s:e] for s, e in zip(at, at[1:], strict=False)]
        assert "".join(parts) == text and [len(p.split()) for p in parts] == lines.words[own].tolist()
        alone = find_chunks(find_lines([text]))
        assert np.array_equal(first[lines.owner[first] == i] - np.searchsorted(lines.owner, i), alone[0])
        assert np.array_equal((end - first)[lines.owner[first] == i], alone[1] - alone[0])
        _, _, alone_start, alone_hashes, alone_reach = find_seeds([text])
        assert np.array_equal(start[owner == i], alone_start) and np.array_equal(hashes[owner == i], alone_hashes)
        assert np.array_equal(reach[owner == i], alone_reach)


def test_repeated_passages_stay_in_one_document(spark):
    shared = made_up_text(99, 9)
    texts = {1: made_up_text(1, 12) + shared + made_up_text(2, 8), 2: shared + made_up_text(3, 15), 3: made_up_text(4, 5) + shared,
             4: made_up_text(5, 20), 5: "", 6: None, 7: made_up_text(6, 2000)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, key string")
    out = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert remove_repeated_passages(docs).columns == docs.columns
    assert sum(shared in (t or "") for t in out.values()) == 1
    for i in (1, 2, 3):
        assert out[i] in (texts[i], texts[i].replace(shared, ""))
    assert all(out[i] == texts[i] for i in (4, 5, 6, 7))


def words(seed: int, count: int) -> list[str]:
    return made_up_text(seed, count // 8 + 1).replace(".", "").split()[:count]


@pytest.mark.parametrize("clauses", range(1, 7))
def test_short_passages_of_few_clauses_are_found(spark, clauses):
    rows, passages = [], []
    for i in range(60):
        passage = words(1000 + i, 51)
        for c in range(1, clauses + 1):
            passage[51 * c // clauses - 1] += "."
        passages.append(" ".join(passage) + "\n")
        rows += [(2 * i + k, made_up_text(5000 + 2 * i + k, 5) + passages[i] + made_up_text(9000 + 2 * i + k, 5)) for k in (0, 1)]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in out}
    for i, passage in enumerate(passages):
        assert sorted(texts[2 * i + k] == rows[2 * i + k][1].replace(passage, "") for k in (0, 1)) == [False, True]


def test_passages_without_punctuation_lose_all_but_their_ends(spark):
    rows = [(2 * i + k, " ".join([*words(100 + 2 * i + k, 30), *words(1000 + i, 51), *words(5000 + 2 * i + k, 30)]))
            for i in range(60) for k in (0, 1)]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(60):
        kept = sorted(len(out[2 * i + k].split()) for k in (0, 1))
        assert 60 <= kept[0] <= 71 and kept[1] == 111


def test_copies_and_repeated_rows(spark):
    text = made_up_text(7, 30)
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (None, text)], "doc_id long, text string")
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == 4
    assert {r["doc_id"] for r in rows if r["text"] == text} in ({1}, {2}, {None})
    assert {r["text"] for r in rows} == {text, ""}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, spans int")
    assert remove_repeated_passages(docs).collect() == []
