"""Merkle trees equal those built by plain recursion, and proofs fail for changed rows."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F
from starmart.llm.manifest import audited_documents, folded, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, hash int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root, and for each leaf its siblings before and after it at each level."""
    paths, nodes, own = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            start = at // 8 * 8
            paths[i].append((nodes[start:at], nodes[at + 1:start + 8]))
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        own = [at // 8 for at in own]
    return nodes[0] if nodes else "", paths


def plain_audit(rows: list[tuple]) -> list[tuple]:
    parts = {}
    for r in sorted(rows, key=lambda r: r[0]):
        parts.setdefault((r[2] is not None, (r[2] or "").encode()), []).append(r)
    names = sorted(parts)
    trees = {n: plain_tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in parts[n]]) for n in names}
    root, tops = plain_tree([trees[n][0] for n in names])
    out = []
    for n, top in zip(names, tops, strict=True):
        for (i, text, lang, source, size), path in zip(parts[n], trees[n][1], strict=True):
            path = path + top
            if text is not None and zlib.crc32(str(i).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(i, source, lang, size, text)
            for before, after in path:
                node = sha("".join([*before, node, *after]))
            original = next(r for r in parts[n] if r[0] == i)
            out.append((i, leaf(i, source, lang, size, original[1]), trees[n][0], root,
                        sha("".join(x for before, after in path for x in [*before, *after])), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("count", [0, 1, 9, 700])
def test_audit_equals_a_plain_tree(spark, tmp_path, count):
    r = random.Random(count)
    langs = [None, "", "en", "en", "en", "én", "zh", *(f"x{i}" for i in range(8))]
    rows = [(i * 7 - 50, r.choice([None, "", "Éa: ÄB", "Some Text", "plain", "Long " * 5000]), langs[min(r.randrange(40), 14)] if i else "one",
             r.choice([None, "s"]), r.choice([None, 5])) for i in range(count)]
    r.shuffle(rows)
    spark.createDataFrame([(*x, 1, 2) for x in rows], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(x) for x in audited_documents(spark, str(tmp_path)).collect()) == plain_audit(rows)


def test_repeated_rows_and_a_part_that_spans_several_blocks(spark):
    leaves = spark.range(9000).select((F.col("id") % 8990).alias("place"), F.lit("").alias("tree"),
                                      F.sha2((F.col("id") % 8990).cast("string"), 256).alias("hash"))
    out = merkle_manifest(leaves, ["place"]).withColumn("again", folded("hash")).collect()
    expected = plain_tree([sha(str(i)) for i in sorted(i % 8990 for i in range(9000))])[0]
    assert len(out) == 9000 and {(r["subroot"], r["root"], r["again"]) for r in out} == {(expected,) * 3}
