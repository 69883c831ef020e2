"""Approximate results within their stated error; the sample within its bounds."""

from __future__ import annotations

import math

from starmart.plans import estimates
from starmart.plans.common import CASUALTY_RECORDS_SQL, CURRENT_SQL


def test_distinct_accidents_within_five_percent(spark, odd_dir, duck_odd):
    got = {r.District: (r.rows, r.approx_accidents)
           for r in estimates.approx_distinct_accidents_by_district(spark, odd_dir).collect()}
    exact = duck_odd.execute("SELECT Local_Authority_District, count(*), count(DISTINCT Accident_Index) "
                             "FROM accidents GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for district, rows, distinct in exact:
        assert got[district][0] == rows
        assert abs(got[district][1] - distinct) <= 0.05 * distinct


def test_quantiles_within_rank_error(spark, odd_dir, duck_odd):
    rows = estimates.approx_casualty_age_quantiles(spark, odd_dir).collect()
    ages = duck_odd.execute(f"SELECT Casualty_Class, list(Age_of_Casualty ORDER BY Age_of_Casualty) "
                            f"FROM ({CASUALTY_RECORDS_SQL}) WHERE Age_of_Casualty >= 0 GROUP BY 1").fetchall()
    by_class = dict(ages)
    assert len(rows) == len(by_class)
    for r in rows:
        values = by_class[r.Casualty_Class]
        n = len(values)
        assert r.casualties == n
        for q, v in ((0.5, r.median_age), (0.9, r.p90_age)):
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert v in values[lo - 1:hi]


def test_sample_keeps_every_fatal_accident_and_stays_in_bounds(spark, odd_dir, duck_odd):
    sample = estimates.stratified_sample_by_severity(spark, odd_dir, seed=42).cache()
    assert sample.count() == sample.select("Accident_Index").distinct().count()
    counts = dict(duck_odd.execute(f"SELECT Accident_Severity, count(*) FROM ({CURRENT_SQL}) GROUP BY 1").fetchall())
    kept = {r.Accident_Severity: r["count"] for r in sample.groupBy("Accident_Severity").count().collect()}
    assert kept.get(1, 0) == counts.get(1, 0)
    for severity, p in ((2, 0.1), (3, 0.01)):
        n = counts.get(severity, 0)
        assert abs(kept.get(severity, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    assert set(kept) <= {1, 2, 3}
    again = estimates.stratified_sample_by_severity(spark, odd_dir, seed=42)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)
