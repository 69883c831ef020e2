"""The star-schema tables against their reference SQL, on clean and on odd rows."""

from __future__ import annotations

import pytest
from compare import assert_same

from starmart.plans import warehouse as wh

CASES = [
    (wh.dim_roads, wh.DIM_ROADS_SQL),
    (wh.dim_conditions, wh.DIM_CONDITIONS_SQL),
    (wh.dim_places, wh.DIM_PLACES_SQL),
    (wh.dim_dates, wh.DIM_DATES_SQL),
    (wh.dim_drivers, wh.DIM_DRIVERS_SQL),
    (wh.casualty_averages, wh.CASUALTY_AVERAGES_SQL),
    (wh.fact_accidents, wh.FACT_ACCIDENTS_SQL),
    (wh.current_fact_accidents, wh.CURRENT_FACT_ACCIDENTS_SQL),
    (wh.scan_accidents, wh.SCAN_ACCIDENTS_SQL),
    (wh.scan_vehicles, wh.SCAN_VEHICLES_SQL),
    (wh.scan_casualties, wh.SCAN_CASUALTIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert assert_same(query(spark, odd_dir), duck_odd, sql) > 0


def test_keyed_vehicles_positions_match_reference(spark, odd_dir, duck_odd):
    # Rows tied on the six sort columns may take their IDs in any order, so the
    # IDs are checked against the sort columns and the rows without the IDs.
    keyed = wh.keyed_vehicles(spark, odd_dir).cache()
    order = ", ".join(wh.DRIVER_ID_ORDER)
    assert_same(keyed.select(*wh.DRIVER_ID_ORDER, "Driver_ID"), duck_odd,
                f"SELECT {order}, Driver_ID FROM ({wh.KEYED_VEHICLES_SQL})")
    assert_same(keyed.drop("Driver_ID"), duck_odd, "SELECT * FROM vehicles")
    keyed.unpersist()


def test_keyed_vehicles_do_not_depend_on_partitioning(spark, small_dir):
    from starmart.sources.tables import read_table

    vehicles = read_table(spark, small_dir, "vehicles")
    a = wh.key_vehicles(vehicles.repartition(7), partitions=3).select(*wh.DRIVER_ID_ORDER, "Driver_ID")
    b = wh.key_vehicles(vehicles.coalesce(1), partitions=11).select(*wh.DRIVER_ID_ORDER, "Driver_ID")
    assert sorted(a.collect()) == sorted(b.collect())
    ids = [r.Driver_ID for r in a.collect()]
    assert sorted(ids) == list(range(vehicles.count()))


def test_fact_joined_in_small_blocks(spark, odd_dir, duck_odd):
    # Blocks this small cut the catch-all accident into many parts.
    fact = wh.fact_accidents(spark, odd_dir, driver_block=5)
    assert_same(fact, duck_odd, wh.FACT_ACCIDENTS_SQL)


def _tables(spark, db):
    from starmart.sources import catalog

    return {k: sorted(map(tuple, catalog.read_table(spark, db, k).collect()), key=repr) for k in wh.DEFAULT_TABLES}


def test_build_twice_leaves_identical_tables(spark, small_dir, duck_small):
    db = "wh_twice"
    first = wh.build_warehouse(spark, small_dir, database=db)
    assert_same(first, duck_small, wh.BUILD_WAREHOUSE_SQL)
    before = _tables(spark, db)
    assert_same(wh.build_warehouse(spark, small_dir, database=db), duck_small, wh.BUILD_WAREHOUSE_SQL)
    assert _tables(spark, db) == before
    assert_same(spark.table(f"{db}.fact_accidents"), duck_small, wh.FACT_ACCIDENTS_SQL)


def test_resume_after_an_interrupted_run(spark, small_dir, duck_small):
    import os

    from starmart.sources import catalog

    db = "wh_resume"
    location = catalog.ensure_database(spark, db).replace("file:", "")
    # What a stopped run may leave: a table with another schema, a partial table,
    # a view in a table's place, and files the catalog does not know about.
    catalog.overwrite_table(spark.createDataFrame([("x",)], "junk string"), db, "dim_roads")
    catalog.overwrite_table(spark.range(3).toDF("Driver_ID"), db, "dim_drivers")
    spark.sql(f"CREATE VIEW {db}.dim_dates AS SELECT 1 AS one")
    for name in ("fact_accidents", "dim_places"):
        os.makedirs(f"{location}/{name}", exist_ok=True)
        with open(f"{location}/{name}/part-00000.csv", "w") as f:
            f.write("left,over\n")
    result = wh.resume_warehouse_refresh(spark, small_dir, database=db)
    assert_same(result, duck_small, wh.BUILD_WAREHOUSE_SQL)
    sqls = {"dim_roads": wh.DIM_ROADS_SQL, "dim_conditions": wh.DIM_CONDITIONS_SQL, "dim_places": wh.DIM_PLACES_SQL,
            "dim_dates": wh.DIM_DATES_SQL, "dim_drivers": wh.DIM_DRIVERS_SQL, "fact_accidents": wh.FACT_ACCIDENTS_SQL}
    for name, sql in sqls.items():
        assert_same(catalog.read_table(spark, db, name), duck_small, sql)


def test_fact_keys_resolve_in_their_dimensions(spark, odd_dir):
    from pyspark.sql import functions as F

    tables = wh.warehouse_tables(wh.scan_accidents(spark, odd_dir), wh.scan_vehicles(spark, odd_dir),
                                 wh.scan_casualties(spark, odd_dir))
    fact = tables["fact_accidents"]
    assert fact.join(tables["dim_drivers"], "Driver_ID", "left_anti").count() == 0
    keyed_conditions = fact.where(F.col("Conditions_ID").isNotNull())
    assert keyed_conditions.join(tables["dim_conditions"], "Conditions_ID", "left_anti").count() == 0
    assert tables["dim_places"].count() == spark.read.parquet(f"{odd_dir}/accidents.parquet").count()
    assert tables["dim_drivers"].count() == spark.read.parquet(f"{odd_dir}/vehicles.parquet").count()
    assert tables["dim_drivers"].select("Driver_ID").distinct().count() == tables["dim_drivers"].count()


def test_distinct_dimensions_come_from_one_reading(spark, small_dir):
    tables = wh.warehouse_tables(wh.scan_accidents(spark, small_dir), wh.scan_vehicles(spark, small_dir),
                                 wh.scan_casualties(spark, small_dir))
    assert tables["dim_places"].inputFiles()
    for name in wh.DISTINCT_SOURCES:
        assert tables[name].inputFiles() == []  # made from rows found before, not from the accidents again


@pytest.mark.parametrize("rows", [
    [],
    # Repeated rows, rows of NULLs, and -1 beside 0, which conditions treat alike.
    [(5, 1, 3, -1, 2, 0, "01/02/2020", 7), (5, 1, 3, 0, 2, -1, "01/02/2020", 7), (5, 1, 3, 0, 2, -1, "01/02/2020", 7),
     (None,) * 8, (None,) * 8, (None, 1, 3, None, 2, 0, "", None), (5, None, 3, 1, None, 0, None, 7)],
])
def test_distinct_sources_give_the_same_dimensions(spark, rows):
    columns = [c for columns in wh.DISTINCT_SOURCES.values() for c in columns]
    accidents = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c == 'Date' else 'int'}" for c in columns))
    sources = wh.distinct_sources(accidents)
    for name, build in (("dim_roads", wh.roads_dimension), ("dim_conditions", wh.conditions_dimension),
                        ("dim_dates", wh.dates_dimension)):
        got, want = build(sources[name]), build(accidents)
        assert got.schema == want.schema
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
