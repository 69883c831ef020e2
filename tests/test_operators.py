"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.joins import broadcast_if_small, split_join
from starmart.operators.keys import positional_ids
from starmart.operators.sampling import stratified_sample
from starmart.operators.versions import latest_per_key, newer_versions, version_changes

T = [dt.datetime(2020, 1, d) for d in range(1, 4)]


def test_latest_per_key_prefers_latest_then_smallest_row(spark):
    rows = [("k1", T[0], 5, "x"), ("k1", T[1], 9, None), ("k1", T[1], 9, "b"), ("k1", T[1], 9, "a"),
            ("k2", T[2], None, "z"), ("k2", T[2], 1, "z"), ("k3", T[0], 1, "q"), ("k3", T[0], 1, "q")]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int, s string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect())
    assert got == [("k1", T[1], 9, "a"), ("k2", T[2], 1, "z"), ("k3", T[0], 1, "q")]


def test_merging_in_any_grouping_gives_the_same_table(spark):
    rnd = random.Random(3)
    rows = [(f"k{rnd.randint(0, 9)}", T[rnd.randint(0, 2)], rnd.choice([None, 1, 2]), f"e{i % 5}") for i in range(80)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int, e string")
    whole = sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect())
    held = None
    for extract in ["e3", "e0", "e4", "e1", "e2", "e3"]:
        changes = newer_versions(df.where(F.col("e") == extract), held, "k", "t")
        merged = changes if held is None else held.unionByName(changes)
        # Rebuild the held table from its rows so each merge starts from plain data.
        held = spark.createDataFrame(latest_per_key(merged, "k", "t").collect(), df.schema)
    assert sorted(tuple(r) for r in held.collect()) == whole


def test_version_changes_lists_changed_columns(spark):
    rows = [("k", T[0], 1, None, "f1"), ("k", T[0], 1, None, "f1"), ("k", T[1], 1, None, "f2"),
            ("k", T[1], 2, "x", "f2"), ("k", T[2], 1, None, "f3"), ("j", T[0], 1, None, "f1")]
    df = spark.createDataFrame(rows, "id string, t timestamp, a int, b string, f string")
    got = sorted((r.t, r.f, tuple(r.changed_columns)) for r in version_changes(df, "id", "t", ["t", "f"]).collect())
    assert got == [(T[1], "f2", ("a", "b")), (T[2], "f3", ("a", "b"))]


def test_positional_ids_follow_the_sort_with_nulls_last(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["b", "a", None, "c"]), rnd.choice([None, 2, 1])) for _ in range(200)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(5)
    keyed = [tuple(r) for r in positional_ids(df, ["a", "b"], "id", partitions=4).collect()]
    assert sorted(r[2] for r in keyed) == list(range(200))
    by_id = [r[:2] for r in sorted(keyed, key=lambda r: r[2])]
    def nulls_last(r):
        return (r[0] is None, r[0] or "", r[1] is None, r[1] or 0)

    assert by_id == sorted(by_id, key=nulls_last)


def test_split_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("none", 2), (None, 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "h1"), ("hot", "h2"), ("cold", "c")], "k string, w string")
    want = sorted(map(tuple, big.join(small, "k").select("k", "v", "w").collect()))
    assert sorted(map(tuple, split_join(big, small, "k", F.floor(F.col("v") / 20)).collect())) == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    n = 60
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(45)] + [(i, i + 1) for i in range(30, 45)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    members = {}
    for v in range(n):
        members.setdefault(find(v), []).append(v)
    want = {v: min(members[find(v)]) for v in range(n)}
    vertices = spark.range(n).select(F.col("id"))
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(vertices, e).collect()}
    assert got == want


def test_stratified_sample_is_repeatable_and_keeps_all_certain_rows(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 4).cast("int").alias("s"))
    a = stratified_sample(df, "s", {1: 1.0, 2: 0.1}, "k", seed=5)
    b = stratified_sample(df.repartition(7), "s", {1: 1.0, 2: 0.1}, "k", seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    assert counts[1] == 1250 and 80 <= counts[2] <= 170 and 0 not in counts and 3 not in counts


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    marked = broadcast_if_small(small, 100)
    assert marked is not small
    assert "BroadcastHashJoin" in spark.range(1000).join(marked, "id")._jdf.queryExecution().executedPlan().toString()
    assert broadcast_if_small(small, 5) is small
