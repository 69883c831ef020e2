"""Streaming jobs on small made-up extracts, stopped and restarted, against brute-force replays."""

from __future__ import annotations

import datetime as dt
import itertools
import time

import pytest
from pyspark.sql import functions as F

from starmart.operators.versions import latest_per_key
from starmart.plans.quality import flag_accidents, split_accidents
from starmart.streaming import jobs

SCHEMA = ("Accident_Index string, Police_Force int, Accident_Severity int, Date string, Day_of_Week int, "
          "Light_Conditions int, Weather_Conditions int, Road_Surface_Conditions int, Loaded_At timestamp, "
          "Source_File string")


def load(day: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=7 * day)


# Made-up extracts: (file, load day, rows of (index, force, severity, date)).
EXTRACTS = [
    ("e1", 0, [("A1", 1, 3, "10/05/2020"), ("A2", 1, 2, "10/05/2020"), ("A3", 2, 3, "bad")]),
    ("e2", 1, [("A4", 1, 3, "01/01/2020"), ("A1", 1, 1, "10/05/2020")]),
    # 120 days before 10/05/2020 is 11/01/2020: kept exactly at the watermark, dropped a day earlier.
    ("e3", 2, [("A5", 2, 3, "11/01/2020"), ("A6", 2, 3, "10/01/2020"), ("A7", None, 3, "01/09/2020")]),
    ("e4", 3, [("A8", 1, 3, "03/05/2020"), ("A1", 1, 1, "10/05/2020")]),
    ("e5", 4, [("A9", 3, 2, "02/05/2020"), ("A4", 1, 2, "01/01/2020")]),
]


def rows_of(extracts):
    out = []
    for name, day, rows in extracts:
        for idx, force, sev, date in rows:
            out.append((idx, force, sev, date, 1, 1, 1, 1, load(day), name))
    return out


def brute_force_counts(extracts, delay=120):
    """Counts per (force, date) and the number of late rows, replaying extracts one at a time."""
    counts, latest, late = {}, None, 0
    for name, _, rows in extracts:
        mark = None if latest is None else latest - dt.timedelta(days=delay)
        batch_max = latest
        for idx, force, sev, date in rows:
            try:
                d = dt.datetime.strptime(date, "%d/%m/%Y").date()
            except ValueError:
                continue
            batch_max = d if batch_max is None else max(batch_max, d)
            if mark is None or d >= mark:
                counts[(force, d)] = counts.get((force, d), 0) + 1
            else:
                late += 1
        latest = batch_max
    return counts, late


def land(spark, folder, extracts):
    spark.createDataFrame(rows_of(extracts), SCHEMA).coalesce(1).write.parquet(folder)
    time.sleep(0.01)


def run_in_two_parts(spark, tmp_path, start, groups):
    landing, out, check = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, part in enumerate(groups):
        land(spark, f"{landing}/part-{i}", part)
        if i == 0:
            start(jobs.read_extract_stream(spark, landing, schema), out, check).awaitTermination()
    start(jobs.read_extract_stream(spark, landing, schema), out, check).awaitTermination()
    return out


def test_watermark_advances_extract_by_extract(spark, tmp_path):
    # The second landing file holds three extracts, so one micro-batch spans them.
    out = run_in_two_parts(spark, tmp_path, jobs.stream_daily_counts_watermark, [EXTRACTS[:2], EXTRACTS[2:]])
    got = {(r.Police_Force, r.event_date): r.accidents for r in jobs.daily_counts_result(spark, out).collect()}
    counts, late = brute_force_counts(EXTRACTS)
    assert got == counts
    assert late == 5 and jobs.late_rows_dropped(spark, out) == late


def test_current_accidents_survive_a_restart(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_current_accidents, [EXTRACTS[:3], EXTRACTS[3:]])
    got = sorted(map(tuple, jobs.current_accidents_result(spark, out).collect()))
    every = spark.createDataFrame(rows_of(EXTRACTS), SCHEMA)
    assert got == sorted(map(tuple, latest_per_key(every, "Accident_Index", "Loaded_At").collect()))


def test_casualty_means_keep_state_for_received_records_only(spark, tmp_path):
    # Made-up casualties; the second extract repeats one record and adds others.
    schema = "Accident_Index string, Casualty_Reference int, Age_of_Casualty int, Casualty_Severity int, Loaded_At timestamp, Source_File string"
    extracts = [[("A1", 1, 20, 3), ("A1", 2, None, 2), ("A2", 1, None, 3)], [("A1", 1, 20, 3), ("A1", 3, 41, 3), ("A3", 1, -1, 1)]]
    landing, out, check = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    for i, rows in enumerate(extracts):
        df = spark.createDataFrame([(*r, load(i), f"e{i}") for r in rows], schema)
        df.coalesce(1).write.parquet(f"{landing}/part-{i}")
        jobs.stream_casualty_means(jobs.read_extract_stream(spark, landing, df.schema), out, check).awaitTermination()
    got = {r[0]: tuple(r)[1:] for r in jobs.casualty_means_result(spark, out).collect()}
    assert got == {"A1": (3, 30.5, pytest.approx(8 / 3)), "A2": (1, None, 3.0), "A3": (1, -1.0, 1.0)}
    assert [p.name for p in (tmp_path / "checkpoint" / "state").iterdir() if p.is_dir()] == ["0"]


def test_validation_routes_every_streamed_row_once(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_validate_extracts, [EXTRACTS[:1], EXTRACTS[1:]])
    result = jobs.validated_result(spark, out)
    assert result.count() == len(rows_of(EXTRACTS))
    bad = {r.Accident_Index for r in result.where(F.array_contains("reasons", "bad_date")).collect()}
    assert bad == {"A3"}


def test_rows_are_split_by_the_rules_that_give_reasons(spark):
    # Made-up rows: every mix of good, odd and missing dates, weekdays, severities and conditions. 10/05/2020 was a Sunday.
    mixes = itertools.product(["10/05/2020", "31/02/2020", "10/05/0000", "1/5/2020", None], [1, 2, None], [3, 4, None], [-1, None])
    rows = spark.createDataFrame(list(mixes), "Date string, Day_of_Week int, Accident_Severity int, Light_Conditions int").withColumns(
        {"Weather_Conditions": F.lit(1), "Road_Surface_Conditions": F.lit(1)})
    clean, quarantine = split_accidents(rows)
    assert [tuple(r)[:4] for r in clean.collect()] == [("10/05/2020", 1, 3, -1)]
    flagged = flag_accidents(rows).where(F.size("reasons") > 0)
    assert quarantine.count() == 89 and quarantine.exceptAll(flagged).isEmpty()


def test_validation_does_not_cache_batches(spark, tmp_path, monkeypatch):
    cached = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, *_: cached.append(df) or df)
    run_in_two_parts(spark, tmp_path, jobs.stream_validate_extracts, [EXTRACTS[:1], EXTRACTS[1:]])
    assert not cached


def test_an_extract_in_several_batches_is_not_late_by_its_own_dates(spark, tmp_path):
    # Made-up extracts: the second one starts with its newest row; the older one comes in a later batch.
    first = ("e1", 0, [("A1", 1, 3, "01/01/2020")])
    newest, oldest = ("e2", 1, [("A2", 1, 3, "01/12/2020")]), ("e2", 1, [("A3", 1, 3, "02/01/2020")])
    out = run_in_two_parts(spark, tmp_path, jobs.stream_daily_counts_watermark, [[first, newest], [oldest]])
    assert jobs.late_rows_dropped(spark, out) == 0
    assert sum(r.accidents for r in jobs.daily_counts_result(spark, out).collect()) == 3


def test_a_new_checkpoint_on_an_old_output_is_refused(spark, tmp_path):
    out = run_in_two_parts(spark, tmp_path, jobs.stream_validate_extracts, [EXTRACTS[:1], EXTRACTS[1:]])
    rows = jobs.read_extract_stream(spark, str(tmp_path / "landing"), spark.createDataFrame([], SCHEMA).schema)
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.stream_validate_extracts(rows, out, str(tmp_path / "new-checkpoint"))
