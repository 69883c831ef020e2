"""Near copies, benchmark leaks, packing, toxicity and quality on small invented tables."""

import os
import random
import zlib

import numpy as np
import pytest
from starmart.llm.decontamination import drop_leaks, find_leaks
from starmart.llm.near_dedup import keep_one_per_class, near_duplicate_classes
from starmart.llm.packing import pack, plan_packing
from starmart.llm.quality import IsolationForest, fit_forest, judge, repeated_words
from starmart.llm.toxicity import drop_toxic, maximal_segments

DOCS = "doc_id long, text string, lang string, key string"


def words(seed: int, n: int) -> list[str]:
    """Invented words."""
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def test_near_copies_share_a_class_and_one_stays(spark):
    base = words(1, 200)
    edited = [*base[:100], "other", *base[101:]]
    texts = [(5, " ".join(base)), (3, " ".join(edited)), (4, " ".join(base)), (4, " ".join(base)), (9, " ".join(words(2, 200))),
             (10, None), (11, ""), (None, "short"), (12, " ".join(words(3, 40_000)))]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in texts], DOCS)
    classes = [(r["doc_id"], r["class_id"]) for r in near_duplicate_classes(docs).collect()]
    assert sorted(classes, key=str) == sorted(
        [(5, 3), (3, 3), (4, 3), (4, 3), (9, 9), (10, 10), (11, 10), (None, None), (12, 12)], key=str)
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([3, 9, 10, None, 12], key=str)


def test_edited_copies_of_a_frequent_text_are_found(spark):
    base = words(1, 200)
    rows = [(i, " ".join(base)) for i in range(100)] + [(1000 + i, " ".join(words(100 + i, 200))) for i in range(170)]
    for i in range(30):
        edited = list(base)
        for k, new in enumerate(words(500 + i, 4)):
            edited[10 + i + 40 * k] = new
        rows.append((200 + i, " ".join(edited)))
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCS)
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert classes == {i: 0 if i < 1000 else i for i, _ in rows}


def test_near_copies_of_nothing(spark):
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).collect() == []


ASKED = "A train leaves Paris with 40 passengers and travels 120 km before it reaches the town where Anna waits for 40 minutes"
RENUMBERED = "A train leaves Lyon with 55 passengers and travels 300 km before it reaches the town where Maria waits for 55 minutes"
MIXED_UP = "A train leaves Lyon with 55 passengers and travels 300 km before it reaches the town where Maria waits for 77 minutes"


def test_benchmark_questions_are_found_with_new_values(spark):
    texts = {1: "Some words first. " + ASKED + " and more.", 2: RENUMBERED, 3: " ".join(words(4, 60)), 4: None, 5: ""}
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()], DOCS)
    items = spark.createDataFrame([(7, ASKED), (8, "too short"), (9, None)], "item_id long, text string")
    found = find_leaks(docs.selectExpr("doc_id as key", "doc_id", "text"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7)}
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {3, 4, 5}
    assert drop_leaks(docs, items.limit(0)).count() == 5


def test_values_must_correspond(spark):
    docs = spark.createDataFrame([(1, 1, MIXED_UP)], "key long, doc_id long, text string")
    items = spark.createDataFrame([(7, ASKED)], "item_id long, text string")
    # The whole question has one number twice, the text has two: no window shift explains both.
    assert find_leaks(docs, items, min_share=0.95).collect() == []


def test_a_changed_value_costs_only_its_own_windows(spark):
    changed = ASKED[::-1].replace("04", "14", 1)[::-1]  # the last 40 becomes 41
    texts = [(1, changed), (2, "He said: to be, or NOT to be!"), (3, "to be or to be"), (4, "?!"), (5, changed)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("doc_id", "text", "text as key")
    items = spark.createDataFrame([(7, ASKED), (8, "To be or not to be"), (9, "..."), (8, "To be or not to be")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["windows"] for r in find_leaks(docs, items).collect()}
    total = len(ASKED.split()) - 7
    assert found == {(1, 7): total - 2, (5, 7): total - 2, (2, 8): 1}


def test_packing_plan_fills_sequences_without_gaps():
    r = random.Random(5)
    for capacity in (10, 64):
        lengths = {n: r.randint(0, 9) for n in range(1, capacity + 1)}
        plan, filled = plan_packing(lengths, capacity), {}
        for n, count in lengths.items():
            sequence, offset = plan.lookup(np.full(count, n), np.arange(count))
            for s, o in zip(sequence.tolist(), offset.tolist(), strict=True):
                filled.setdefault(s, []).append((o, n))
        for parts in filled.values():
            parts.sort()
            assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts]])[:-1].tolist()
            assert sum(n for _, n in parts) <= capacity
        assert len(filled) == plan.sequences <= 1.1 * sum(n * c for n, c in lengths.items()) / capacity + 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packed_pieces_hold_all_tokens(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "One, two. <|endoftext|> ΣΑΣ", "İstanbul's 3.5% — naïve?!\n...", " ".join(words(6, 3000))]
    got = pack(spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], DOCS)).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected = [(p, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                    for p, at in enumerate(range(0, len(ids), 2048))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == i) == expected


def test_maximal_segments_match_the_definition():
    def recursive(scores, start, end):
        options = [(sum(scores[i:j]), i - j, i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
        if not options or (best := max(options))[0] <= 0:
            return []
        _, _, i, j = best
        return [*recursive(scores, start, i), (i, j), *recursive(scores, j, end)]

    r = random.Random(3)
    for _ in range(60):
        scores = [float(r.choice([-5.5, -3.25, -1.125, 2.0625, 4.03125, 6.015625])) for _ in range(9)]
        assert sum(s for _, _, s in maximal_segments(scores)) == pytest.approx(
            sum(sum(scores[i:j]) for i, j in recursive(scores, 0, len(scores))))


def test_segments_of_long_falling_totals_are_found_quickly():
    segments = maximal_segments([1.0, -2.0] * 500_000)
    assert len(segments) == 500_000 and segments[-1] == (999_998, 999_999, 1.0)


def test_toxic_documents_go(spark, tmp_path):
    # Invented texts: the word "grobnak" marks the toxic ones.
    def text(i: int) -> str:
        return " ".join([*words(i % 7, 30), *(["grobnak"] * 6 if i % 4 == 0 else []), *words(i % 5, 20)])

    docs = spark.createDataFrame([*[(i, text(i), "en", "x") for i in range(400)], (400, None, "en", "x"), (401, "", "en", "x")], DOCS)
    labels = spark.createDataFrame([*[(i, int(i % 4 == 0)) for i in range(400)], (None, 1), (3, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(402) if i % 4 or i == 400}


def test_repeated_words_match_a_count_of_windows():
    r = random.Random(8)
    for _ in range(40):
        text = r.choices("ab", k=r.randint(0, 40))
        windows = [tuple(text[i:i + 8]) for i in range(len(text) - 7)]
        inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        assert repeated_words(text) == len(inside)


def test_quality_of_odd_rows_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", "x"), (2, " ".join(words(9, 50)), "en", "x"), (None, "a b " * 50, "en", "x")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r["doc_id"]: (r["n_words"], r["base_failed"], r["kept"]) for r in judge(docs, *fit_forest(docs, labels)).collect()}
    assert rows == {1: (0, True, False), 2: (50, False, True), None: (100, True, False)}


def test_every_labelled_document_shapes_the_quality_forest(spark):
    # Invented texts.
    docs = spark.range(6000).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 30), x -> 'word' || pmod(xxhash64(x, id), 100000)), ' ') AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    planted, seen = IsolationForest.settle, []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(IsolationForest, "settle", lambda self, reached: seen.append(reached) or planted(self, reached))
        forest, threshold = fit_forest(docs, labels)
    shaping = docs.where("pmod(xxhash64(doc_id), 2) = 0").count()
    assert (seen[0].sum(axis=1) == shaping).all() and shaping > 2500
    rows = judge(docs, forest, threshold).where("pmod(xxhash64(doc_id), 2) = 1").collect()
    assert sum(not r["kept"] for r in rows) <= 0.005 * len(rows)
