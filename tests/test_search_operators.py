"""Itemsets, nearest places, close pairs, cores and steady periods against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from starmart.operators.cores import core_numbers
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.periods import steady_periods
from starmart.plans import history


def km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def places(r: random.Random, count: int) -> list[tuple[float, float]]:
    """Positions near the poles, the date line and each other."""
    centres = [(179.99, 10.0), (-179.99, 10.0), (0.0, 89.99), (120.0, 90.0), (-3.0, -89.95), (1.0, 52.0), (1.001, 52.0)]
    return [(max(-180.0, min(180.0, lon + r.uniform(-0.02, 0.02))), max(-90.0, min(90.0, lat + r.uniform(-0.02, 0.02))))
            for lon, lat in r.choices(centres, k=count)]


def test_itemsets_equal_a_count_of_all_subsets(spark):
    r = random.Random(1)
    baskets = [(r.sample("abcdefg", r.randint(0, 6)) + ["a"] * r.randint(0, 2) + [None], r.randint(0, 3), 5) for _ in range(60)]
    expected = {}
    for items, n, m in baskets:
        for size in range(1, 8):
            for s in itertools.combinations(sorted({x for x in items if x}), size):
                old = expected.get(s, (0, 0))
                expected[s] = (old[0] + n, old[1] + m)
    df = spark.createDataFrame(baskets, "items array<string>, n long, m long")
    got = {tuple(x["items"]): (x["n"], x["m"]) for x in frequent_itemsets(df, ["n", "m"], 9).collect()}
    assert got == {s: v for s, v in expected.items() if v[0] >= 9} and max(map(len, got)) > 2
    assert frequent_itemsets(df.limit(0), ["n"], 1).collect() == []


def plain_cores(edges: set[tuple[int, int]]) -> dict[int, int]:
    """Core numbers by taking away the vertex with fewest neighbours again and again."""
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    cores, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = cores[v] = max(k, len(near[v]))
        for other in near.pop(v):
            near[other].discard(v)
    return cores


def test_core_numbers_equal_peeling(spark):
    r = random.Random(4)
    edges = [(r.randint(1, 40), r.randint(1, r.choice([8, 40]))) for _ in range(170)] + [(100 + i, 101 + i) for i in range(30)]
    got = {x["id"]: x["core"] for x in core_numbers(spark.createDataFrame(edges, "src int, dst int")).collect()}
    assert got == plain_cores(set(edges)) and max(got.values()) > 3
    assert core_numbers(spark.createDataFrame([], "src int, dst int")).collect() == []


def plain_periods(values: list[int], least: int, penalty: float) -> list[int]:
    """The best division by trying all of them."""
    size, options = len(values), []
    for count in range(size // least):
        for cuts in itertools.combinations(range(least, size - least + 1), count):
            bounds = [0, *cuts, size]
            if all(b - a >= least for a, b in itertools.pairwise(bounds)):
                parts = [values[a:b] for a, b in itertools.pairwise(bounds)]
                options.append((sum(float(np.var(p)) * len(p) + penalty for p in parts), bounds[:-1]))
    low = min((c for c, _ in options), default=0)
    return min((s for c, s in options if c <= low + 1e-6), key=lambda s: (len(s), s), default=[0])


def test_steady_periods_equal_an_exhaustive_search():
    r = random.Random(5)
    for _ in range(150):
        values = [r.choice([0, 1, 1, 4, 9]) if r.random() < 0.4 else r.choice([2, 7]) * (i // r.choice([3, 5]) % 2) for i in range(r.randint(1, 13))]
        least, penalty = r.choice([1, 2, 3]), r.choice([0.0, 1.0, 8.0])
        assert steady_periods(np.array(values), least, penalty) == plain_periods(values, least, penalty)


def test_district_periods_cover_all_months(spark, small_dir):
    rows = history.district_trend_breaks(spark, small_dir, price=0.5).collect()
    assert {r["first_month"].day for r in rows} == {1} and any(r["change"] for r in rows)
    by_district = {}
    for r in sorted(rows, key=lambda r: (r["District_Code"], r["first_month"])):
        by_district.setdefault(r["District_Code"], []).append(r)
    for periods in by_district.values():
        assert periods[0]["change"] is None
        for a, b in itertools.pairwise(periods):
            assert (b["first_month"] - a["last_month"]).days in (28, 29, 30, 31)
            assert b["change"] == pytest.approx(b["monthly_mean"] - a["monthly_mean"])
