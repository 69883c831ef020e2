"""Merkle manifests: one hash vouches for a dataset, and short proofs for its rows.

The rows of each part of a dataset are the leaves of a tree in which every
``ARITY`` neighbours are hashed into their parent. The roots of all parts, in
order, are the leaves of one more tree. A row's proof lists the hashes beside
it on the way up, so anyone with the dataset's root can check that row alone.

A level of a tree is a table of nodes with their places. Windows over blocks of
places give each node its siblings as lag and lead columns at fixed offsets,
masked by its slot in the run and the length of the run; the first child of each
run makes the parent. Blocks have a fixed size, so a part with most of the rows
is still hashed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import split_join
from starmart.operators.keys import positional_ids
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

ARITY = 8
#: Places sorted together; a multiple of ARITY, so no run is split.
BLOCK = ARITY ** 3
STEP = "array<struct<before: string, after: string>>"


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as ``bytes:text``, NULL as ``-``, so different rows never read alike."""
    def field(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def part_name(column: str) -> Column:
    """A part's name that sorts as its value does, byte by byte, with NULL first and apart from the empty text."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with ``place`` in their tree and its ``size``, numbered by many tasks at once."""
    placed = positional_ids(leaves, ["tree", *order], "place")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    joined = split_join(placed, trees, "tree", F.floor(F.col("place") / (BLOCK * ARITY)))
    return joined.withColumn("place", F.col("place") - F.col("first")).drop("first")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the hashes ``before`` and ``after`` them in their run."""
    window = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % ARITY
    run = F.least(F.lit(ARITY), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("hash", k).over(window)).otherwise("") for k in range(ARITY - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("hash", k).over(window)).otherwise("") for k in range(1, ARITY)]
    return nodes.select("*", F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, from the leaves up, and the root of each tree.

    A tree that has its root early passes it on unchanged.
    """
    spark = leaves.sparkSession
    folder = new_work_dir(spark, "manifest")
    leaves.write.parquet(f"{folder}/0")
    levels = [spark.read.parquet(f"{folder}/0")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while True:
        first = _with_siblings(levels[-1]).where(F.col("place") % ARITY == 0)
        parent = F.when(F.col("size") > 1, F.sha2(F.concat("hash", "after"), 256)).otherwise(F.col("hash"))
        first.select("tree", F.floor(F.col("place") / ARITY).alias("place"), F.ceil(F.col("size") / ARITY).alias("size"),
                     parent.alias("hash")).write.parquet(f"{folder}/{len(levels)}")
        above = spark.read.parquet(f"{folder}/{len(levels)}")
        size = -(-size // ARITY)
        if size <= 1:
            return levels, above
        levels.append(above)


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with the ``path`` and the hashes ``known`` that ``roots`` has, each path begun by the siblings below."""
    paths = roots
    for nodes in reversed(levels):
        above = paths.select("tree", F.col("place").alias("parent"), "path", "known")
        step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(STEP))
        joined = _with_siblings(nodes).withColumn("parent", F.floor(F.col("place") / ARITY)).join(above, ["tree", "parent"])
        paths = joined.select(*nodes.columns, F.concat(step, "path").alias("path"), "known")
    return paths


def merkle_manifest(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to ``leaves``.

    ``leaves`` has ``hash`` (lower-case hexadecimal), ``tree`` (the name of its
    part, never NULL) and other columns, of which ``order`` sorts the leaves of a
    part, NULL last. Parts follow each other by name. Leaves that tie are ordered
    by hash, so repeated rows give the same roots in any order. ``path`` holds the
    hashes ``before`` and ``after`` at each level. No leaves give no rows.
    """
    others = [c for c in leaves.columns if c not in ("tree", "hash")]
    spark = leaves.sparkSession
    path = new_work_dir(spark, "leaves")
    leaves.select("tree", "hash", F.struct(*others).alias("row")).write.parquet(path)  # sorting reads them twice
    levels, subroots = _climb(_numbered(spark.read.parquet(path), [*(f"row.{c}" for c in order), "hash"]))
    parts = subroots.select(F.lit("").alias("tree"), "hash", F.col("tree").alias("part"))
    top_levels, root = _climb(_numbered(parts, ["part"]))
    tops = _descend(top_levels, root.select("tree", "place", F.array().cast(STEP).alias("path"), F.col("hash").alias("known")))
    above = tops.select(F.col("part").alias("tree"), "path", F.struct(F.col("hash").alias("subroot"), F.col("known").alias("root")).alias("known"))
    found = _descend(levels, subroots.join(above, "tree"))
    return found.select("tree", "hash", "row.*", "path", "known.*").select(*leaves.columns, "path", "subroot", "root")


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a leaf's hash and its path; only an unchanged row gives the manifest's root."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def path_hash(path: str | Column = "path") -> Column:
    """SHA-256 of all hashes in a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["after"])), ""), 256)


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language, tried out: a third of the texts are put in lower case and must not pass.

    The changed rows are those whose ``doc_id`` has a CRC-32 that 3 divides. Texts without capital letters stay valid.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id", part_name("lang").alias("tree"), row_hash([*columns, "text"]).alias("hash"),
        F.when(changed, row_hash([*columns, lowered])).alias("changed"))
    found = merkle_manifest(leaves, ["doc_id"]).withColumn("folded_root", folded(F.coalesce("changed", "hash")))
    return found.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", path_hash().alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
