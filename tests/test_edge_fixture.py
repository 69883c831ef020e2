"""The six tables on a hand-made fixture whose expected results were worked out by hand.

All rows are made up for the test: band boundaries, -1 sentinels, NULLs, a
reused road number, colliding condition keys, an unpadded date, an accident
without casualties, one without vehicles and orphan children.
"""

from __future__ import annotations

import pytest

from starmart.plans import warehouse as wh
from starmart.sources.csv_scan import scan_accident_csv, scan_casualty_csv, scan_vehicle_csv

ACCIDENTS = """Accident_Index,Longitude,Latitude,Accident_Severity,Number_of_Vehicles,Number_of_Casualties,Date,\
Day_of_Week,Local_Authority_(District),Local_Authority_(Highway),1st_Road_Class,1st_Road_Number,Road_Type,\
Speed_limit,Light_Conditions,Weather_Conditions,Road_Surface_Conditions
A1,-0.25,51.5,2,2,2,04/01/2005,3,12,H01,3,40,6,30,1,2,2
A2,-0.5,51.25,3,3,2,04/01/2005,3,12,H01,3,40,6,30,1,2,2
A3,,,1,4,2,25/12/2006,2,7,H02,3,40,3,70,-1,-1,-1
A4,1.0,52.0,3,2,1,4/1/2005,3,7,H02,6,0,6,30,4,,1
A5,-2.0,53.0,3,1,0,29/02/2008,6,9,H03,4,100,1,40,1,10,1
A6,-3.0,54.0,2,0,1,29/02/2008,6,9,H03,4,100,1,40,2,-1,1
"""

VEHICLES = """Accident_Index,Vehicle_Reference,Vehicle_Type,Journey_Purpose_of_Driver,Age_of_Driver,Age_of_Vehicle
A1,1,8,1,0,0
A1,2,9,2,29,5
A2,1,2,2,30,6
A2,2,97,1,45,9
A2,3,19,1,46,10
A3,1,98,1,-1,-1
A3,2,20,2,,
A3,3,21,,-5,3
A3,4,,1,50,-1
A4,1,11,1,33,7
A4,2,-1,1,18,12
A5,1,9,1,60,2
A9,1,3,2,22,1
"""

CASUALTIES = """Accident_Index,Age_of_Casualty,Casualty_Severity
A1,20,2
A1,40,3
A2,-1,3
A2,41,3
A3,,1
A3,50,2
A4,,3
A6,10,2
A9,30,3
"""

EXPECTED = {
    "dim_roads": {(40, 6, 3), (40, 3, 3), (0, 6, 6), (100, 1, 4)},
    "dim_conditions": {(1, 2, 2, 122), (0, 0, 0, 0), (4, None, 1, None), (1, 10, 1, 201), (2, 0, 1, 201)},
    "dim_places": [("A1", -0.25, 51.5, 12, "H01", 30), ("A2", -0.5, 51.25, 12, "H01", 30),
                   ("A3", None, None, 7, "H02", 70), ("A4", 1.0, 52.0, 7, "H02", 30),
                   ("A5", -2.0, 53.0, 9, "H03", 40), ("A6", -3.0, 54.0, 9, "H03", 40)],
    "dim_dates": {("04/01/2005", 3, "2005", "01"), ("25/12/2006", 2, "2006", "12"), ("4/1/2005", 3, "05", "/2"),
                  ("29/02/2008", 6, "2008", "02")},
    "dim_drivers": [
        (0, "Taxi driver", "0-29", "0-5"), (1, "Passenger car driver", "0-29", "0-5"),
        (2, "Motorcyclist", "30-45", "6-9"), (3, "Motorcyclist", "30-45", "6-9"),
        (4, "Professional truck driver", "46+", "10+"), (5, "Professional truck driver", "Unknown", "Unknown"),
        (6, "Others", "46+", "10+"), (7, "Others", "Unknown", "0-5"), (8, "Others", "46+", "Unknown"),
        (9, "Others", "30-45", "6-9"), (10, "Others", "0-29", "10+"), (11, "Passenger car driver", "46+", "0-5"),
        (12, "Motorcyclist", "0-29", "0-5")],
    "fact_accidents": [
        ("A1", 0, 2, 2, 2, 30.0, 2.5, 40, 122, "04/01/2005"), ("A1", 1, 2, 2, 2, 30.0, 2.5, 40, 122, "04/01/2005"),
        ("A2", 2, 3, 2, 3, 20.0, 3.0, 40, 122, "04/01/2005"), ("A2", 3, 3, 2, 3, 20.0, 3.0, 40, 122, "04/01/2005"),
        ("A2", 4, 3, 2, 3, 20.0, 3.0, 40, 122, "04/01/2005"), ("A3", 5, 4, 2, 1, 50.0, 1.5, 40, 0, "25/12/2006"),
        ("A3", 6, 4, 2, 1, 50.0, 1.5, 40, 0, "25/12/2006"), ("A3", 7, 4, 2, 1, 50.0, 1.5, 40, 0, "25/12/2006"),
        ("A3", 8, 4, 2, 1, 50.0, 1.5, 40, 0, "25/12/2006"), ("A4", 9, 2, 1, 3, None, 3.0, 0, None, "4/1/2005"),
        ("A4", 10, 2, 1, 3, None, 3.0, 0, None, "4/1/2005")],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    paths = {}
    for name, text in (("accidents", ACCIDENTS), ("vehicles", VEHICLES), ("casualties", CASUALTIES)):
        paths[name] = str(folder / f"{name}.csv")
        with open(paths[name], "w") as f:
            f.write(text)
    built = wh.warehouse_tables(scan_accident_csv(spark, paths["accidents"]),
                                scan_vehicle_csv(spark, paths["vehicles"]),
                                scan_casualty_csv(spark, paths["casualties"]), driver_block=2)
    return {k: [tuple(r) for r in v.collect()] for k, v in built.items()}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_table_matches_hand_worked_result(tables, name):
    got, want = tables[name], EXPECTED[name]
    if isinstance(want, set):
        assert len(got) == len(want) and set(got) == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_fact_overcounts_casualties_per_vehicle(tables):
    fact = tables["fact_accidents"]
    assert sum(r[3] for r in fact) == 20
    assert sum({r[0]: r[3] for r in fact}.values()) == 7
