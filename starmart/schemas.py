"""Column layouts of the record tables and of the warehouse inputs.

The record tables (accidents, vehicles, casualties) carry every column of the
landing extracts plus ``Loaded_At`` and ``Source_File``. The warehouse itself
uses a fixed subset of them, bound by name and typed as declared here.
"""

from __future__ import annotations

ACCIDENT_COLUMNS = [
    "Accident_Index", "Longitude", "Latitude", "Police_Force", "Accident_Severity",
    "Number_of_Vehicles", "Number_of_Casualties", "Date", "Day_of_Week", "Time",
    "Local_Authority_District", "Local_Authority_Highway", "First_Road_Class",
    "First_Road_Number", "Road_Type", "Speed_limit", "Second_Road_Class",
    "Second_Road_Number", "Light_Conditions", "Weather_Conditions",
    "Road_Surface_Conditions", "Urban_or_Rural_Area", "Loaded_At", "Source_File",
]

VEHICLE_COLUMNS = [
    "Accident_Index", "Vehicle_Reference", "Vehicle_Type", "Vehicle_Manoeuvre",
    "Journey_Purpose_of_Driver", "Sex_of_Driver", "Age_of_Driver", "Engine_Capacity_CC",
    "Age_of_Vehicle", "Loaded_At", "Source_File",
]

CASUALTY_COLUMNS = [
    "Accident_Index", "Vehicle_Reference", "Casualty_Reference", "Casualty_Class",
    "Sex_of_Casualty", "Age_of_Casualty", "Casualty_Severity", "Pedestrian_Location",
    "Loaded_At", "Source_File",
]

# Columns that say where and when a row landed rather than what it records.
LOAD_COLUMNS = ["Loaded_At", "Source_File"]

# Warehouse inputs: (column, declared SQL type), in output order.
WAREHOUSE_ACCIDENT_INPUT = [
    ("Accident_Index", "string"),
    ("Longitude", "double"),
    ("Latitude", "double"),
    ("Accident_Severity", "int"),
    ("Number_of_Vehicles", "int"),
    ("Number_of_Casualties", "int"),
    ("Date", "string"),
    ("Day_of_Week", "int"),
    ("Local_Authority_District", "bigint"),
    ("Local_Authority_Highway", "string"),
    ("First_Road_Class", "int"),
    ("First_Road_Number", "int"),
    ("Road_Type", "int"),
    ("Speed_limit", "int"),
    ("Light_Conditions", "int"),
    ("Weather_Conditions", "int"),
    ("Road_Surface_Conditions", "int"),
]

WAREHOUSE_VEHICLE_INPUT = [
    ("Accident_Index", "string"),
    ("Vehicle_Reference", "int"),
    ("Vehicle_Type", "int"),
    ("Journey_Purpose_of_Driver", "int"),
    ("Age_of_Driver", "int"),
    ("Age_of_Vehicle", "int"),
]

WAREHOUSE_CASUALTY_INPUT = [
    ("Accident_Index", "string"),
    ("Age_of_Casualty", "int"),
    ("Casualty_Severity", "int"),
]


def record_columns(table: str) -> list[str]:
    """All columns of a record table, in table order."""
    return {"accidents": ACCIDENT_COLUMNS, "vehicles": VEHICLE_COLUMNS, "casualties": CASUALTY_COLUMNS}[table]


def content_columns(table: str) -> list[str]:
    """Columns of a record table that describe the record itself (load columns left out)."""
    return [c for c in record_columns(table) if c not in LOAD_COLUMNS]
