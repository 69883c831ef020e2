"""Lasting driver keys and withdrawn extracts."""

from __future__ import annotations

from compare import assert_same, rows_of_spark
from pyspark.sql import functions as F

from starmart.plans import registry, warehouse
from starmart.sources import catalog
from starmart.sources.tables import read_table


def test_withdrawn_extracts_leave_no_trace(spark, odd_dir, duck_odd):
    fact = warehouse.withdraw_extracts(spark, odd_dir, database="withdrawn")
    assert_same(fact, duck_odd, warehouse.WITHDRAW_EXTRACTS_SQL)
    files = [r[0] for t in ("accidents", "vehicles", "casualties")
             for r in read_table(spark, odd_dir, t).select("Source_File").distinct().collect()]
    assert warehouse.withdraw_extracts(spark, odd_dir, files, database="withdrawn").count() == 0
    for name in warehouse.DEFAULT_TABLES.values():
        assert catalog.read_table(spark, "withdrawn", name).count() == 0
