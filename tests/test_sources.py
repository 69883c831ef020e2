"""CSV loading by column name, strict typing, type inference and catalog replacement."""

from __future__ import annotations

import os

import pytest

from starmart.functions.dates import clock_hour
from starmart.sources import catalog
from starmart.sources.csv_scan import (
    inferred_types,
    MissingColumnError,
    read_csv_text,
    scan_accident_csv,
    scan_csv,
    scan_vehicle_csv,
    select_by_name,
)


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_columns_bind_by_name_in_any_order_and_case(spark, tmp_path):
    # Made-up vehicle rows: columns reordered, one extra column, mixed-case header.
    path = write(str(tmp_path / "v.csv"),
                 "age_of_vehicle,Extra,VEHICLE_TYPE,Accident_Index,Vehicle_Reference,Age_of_Driver,"
                 "Journey_Purpose_of_Driver\n3,x,9,A1,1,-1,\n,y,,A2,2,45,1\n")
    rows = scan_vehicle_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("A1", 1, 9, None, -1, 3), ("A2", 2, None, 1, 45, None)]
    assert scan_vehicle_csv(spark, path).columns == [
        "Accident_Index", "Vehicle_Reference", "Vehicle_Type", "Journey_Purpose_of_Driver", "Age_of_Driver",
        "Age_of_Vehicle"]


def test_older_header_spellings_are_accepted(spark, tmp_path):
    header = ("Accident_Index,Longitude,Latitude,Accident_Severity,Number_of_Vehicles,Number_of_Casualties,Date,"
              "Day_of_Week,Local_Authority_(District),Local_Authority_(Highway),1st_Road_Class,1st_Road_Number,"
              "Road_Type,Speed_limit,Light_Conditions,Weather_Conditions,Road_Surface_Conditions")
    path = write(str(tmp_path / "a.csv"), header + "\nA1,-0.25,51.5,2,2,2,04/01/2005,3,12, h01 ,3,40,6,30,-1,2,2\n")
    row = scan_accident_csv(spark, path).first()
    assert row.Local_Authority_District == 12 and row.Local_Authority_Highway == " h01 "
    assert row.First_Road_Number == 40 and row.Light_Conditions == -1


def test_missing_column_is_an_error(spark, tmp_path):
    path = write(str(tmp_path / "v.csv"), "Accident_Index,Vehicle_Reference\nA1,1\n")
    with pytest.raises(MissingColumnError):
        scan_vehicle_csv(spark, path)


def test_value_that_does_not_convert_is_an_error(spark, tmp_path):
    path = write(str(tmp_path / "v.csv"),
                 "Accident_Index,Vehicle_Reference,Vehicle_Type,Journey_Purpose_of_Driver,Age_of_Driver,"
                 "Age_of_Vehicle\nA1,1,9,1,29.5,3\n")
    with pytest.raises(Exception, match="does not convert"):
        scan_vehicle_csv(spark, path).collect()


def test_inferred_types(spark, tmp_path):
    path = write(str(tmp_path / "i.csv"),
                 "id,small,big,real,when,text,empty,wide\n"
                 "201501000000001,1,3000000000,1.5,2015-01-17T03:00:00.000000Z,a,,123456789012345678901234\n"
                 "201501000000002,-1,1,2,2015-01-18T03:00:00.000000Z,b,,1\n")
    got = [tuple(r) for r in inferred_types(spark, path).collect()]
    assert got == [("id", "bigint"), ("small", "int"), ("big", "bigint"), ("real", "double"),
                   ("when", "timestamp"), ("text", "string"), ("empty", "string"), ("wide", "double")]


def test_overwrite_replaces_rows_and_schema_despite_leftover_files(spark, tmp_path):
    db = "sink_test"
    location = catalog.ensure_database(spark, db)
    # Files the catalog does not know about, where a managed table would live.
    leftover = location.replace("file:", "") + "/t"
    os.makedirs(leftover, exist_ok=True)
    write(leftover + "/part-0000.csv", "junk\n")
    catalog.overwrite_table(spark.createDataFrame([(1, "a"), (1, "a")], "x int, y string"), db, "t")
    catalog.overwrite_table(spark.createDataFrame([(2.5,)], "z double"), db, "t")
    back = catalog.read_table(spark, db, "t")
    assert back.columns == ["z"] and [r.z for r in back.collect()] == [2.5]
    catalog.overwrite_table(spark.createDataFrame([(1, "a"), (1, "a")], "x int, y string"), db, "t")
    assert sorted(tuple(r) for r in catalog.read_table(spark, db, "t").collect()) == [(1, "a"), (1, "a")]


@pytest.mark.parametrize("row", ["1", "1,2,3"])
def test_csv_rows_of_another_length_raise(spark, tmp_path, row):
    (tmp_path / "rows.csv").write_text(f"a,b\n1,2\n{row}\n")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        scan_csv(spark, str(tmp_path / "rows.csv"), [("a", "int")]).collect()


def test_fractions_do_not_become_whole_numbers(spark):
    df = spark.createDataFrame([(29.0,), (None,)], "a double")
    assert [r["a"] for r in select_by_name(df, [("a", "int")]).collect()] == [29, None]
    with pytest.raises(Exception, match="does not convert"):
        select_by_name(spark.createDataFrame([(29.5,)], "a double"), [("a", "int")]).collect()


def test_times_with_a_line_break_have_no_hour(spark):
    df = spark.createDataFrame([("12:30",), ("12:30\n",)], "Time string")
    assert [r[0] for r in df.select(clock_hour("Time")).collect()] == [12, None]


def test_failed_write_keeps_the_old_table(spark):
    from pyspark.sql import functions as F

    catalog.overwrite_table(spark.range(3), "keep_old", "t")
    with pytest.raises(Exception, match="made up to fail"):
        catalog.overwrite_table(spark.range(5).select(F.raise_error(F.lit("made up to fail")).cast("long").alias("id")), "keep_old", "t")
    assert catalog.read_table(spark, "keep_old", "t").count() == 3
    catalog.overwrite_table(spark.range(4), "keep_old", "t")
    assert catalog.read_table(spark, "keep_old", "t").count() == 4


@pytest.mark.parametrize("multi_line", [False, True])
def test_quoted_empty_fields_are_empty_texts(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text('a,b,c\n"",,x\n,"",y\n')
    rows = read_csv_text(spark, str(tmp_path / "a.csv"), multi_line).collect()
    assert [tuple(r) for r in rows] == [("", None, "x"), (None, "", "y")]
