"""Column rules for coded values: sentinel recoding, composite keys, bands and classes.

Each rule is a pure ``Column -> Column`` expression built from Spark's
built-in functions, so it stays inside whole-stage code generation. The rule
data (bands, code lists, weights) is plain Python data handed to one general
builder, so each rule is stated once and shared by every job that needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The in-band code for "missing or out of range" in the accident coding.
MISSING_CODE = -1


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_sentinel(c: str | Column, sentinel: int = MISSING_CODE, replacement: int = 0) -> Column:
    """Replace exactly ``sentinel`` with ``replacement``; NULL and other values pass through."""
    c = col_of(c)
    return F.when(c == sentinel, F.lit(replacement)).otherwise(c)


def weighted_key(parts: Sequence[tuple[str | Column, int]]) -> Column:
    """Sum of ``part * weight``; NULL when any part is NULL."""
    total = None
    for part, weight in parts:
        term = col_of(part) * F.lit(weight)
        total = term if total is None else total + term
    return total


# Conditions key: light, weather and surface codes after recoding, weighted
# 100, 10 and 1. Distinct triples can share a key once a code reaches 10.
CONDITION_CODES = ["Light_Conditions", "Weather_Conditions", "Road_Surface_Conditions"]
CONDITION_WEIGHTS = [100, 10, 1]


def recoded_conditions() -> list[Column]:
    """The three condition codes with -1 recoded to 0, keeping their names."""
    return [recode_sentinel(c).alias(c) for c in CONDITION_CODES]


def conditions_id(light: str | Column = "Light_Conditions", weather: str | Column = "Weather_Conditions",
                  surface: str | Column = "Road_Surface_Conditions", recode: bool = True) -> Column:
    """Composite conditions key; the parts are recoded first unless ``recode`` is False."""
    parts = [light, weather, surface]
    if recode:
        parts = [recode_sentinel(p) for p in parts]
    return weighted_key(list(zip(parts, CONDITION_WEIGHTS)))


def band(c: str | Column, bands: Sequence[tuple[int, int, str]], negative_label: str, default_label: str) -> Column:
    """Label ``c`` by the first inclusive ``(low, high, label)`` band that holds it.

    Values below zero get ``negative_label``; anything else, NULL included,
    gets ``default_label``.
    """
    c = col_of(c)
    expr = None
    for low, high, label in bands:
        cond = c.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = F.when(c < 0, negative_label) if expr is None else expr.when(c < 0, negative_label)
    return expr.otherwise(default_label)


# Driver and vehicle age bands: (low, high, label), inclusive; negative ages
# are unknown and every other value, NULL included, falls in the open band.
DRIVER_AGE_BANDS = [(0, 29, "0-29"), (30, 45, "30-45")]
DRIVER_AGE_OPEN_BAND = "46+"
VEHICLE_AGE_BANDS = [(0, 5, "0-5"), (6, 9, "6-9")]
VEHICLE_AGE_OPEN_BAND = "10+"
UNKNOWN_LABEL = "Unknown"


def driver_age_band(c: str | Column = "Age_of_Driver") -> Column:
    return band(c, DRIVER_AGE_BANDS, UNKNOWN_LABEL, DRIVER_AGE_OPEN_BAND)


def vehicle_age_band(c: str | Column = "Age_of_Vehicle") -> Column:
    return band(c, VEHICLE_AGE_BANDS, UNKNOWN_LABEL, VEHICLE_AGE_OPEN_BAND)


# Casualty age bands: inclusive (low, high, label); 60 and over is the open band.
CASUALTY_AGE_BANDS = [(0, 15, "0-15"), (16, 24, "16-24"), (25, 59, "25-59")]


def casualty_age_band(c: str | Column = "Age_of_Casualty") -> Column:
    c = col_of(c)
    expr = None
    for low, high, label in CASUALTY_AGE_BANDS:
        cond = c.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(c >= 60, "60+").otherwise(UNKNOWN_LABEL)


# Driver types, first matching rule wins: (label, vehicle type codes,
# required journey purpose or None). Everything else, NULLs included, is "Others".
DRIVER_TYPE_RULES = [
    ("Taxi driver", [8], None),
    ("Passenger car driver", [9], None),
    ("Motorcyclist", [2, 3, 4, 5, 97], None),
    ("Professional truck driver", [19, 20, 21, 98], 1),
]
DRIVER_TYPE_DEFAULT = "Others"


def classify(rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """First ``(label, condition)`` whose condition is true; a NULL condition falls through."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def driver_type(vehicle_type: str | Column = "Vehicle_Type",
                journey_purpose: str | Column = "Journey_Purpose_of_Driver") -> Column:
    vt, jp = col_of(vehicle_type), col_of(journey_purpose)
    rules = []
    for label, codes, purpose in DRIVER_TYPE_RULES:
        cond = vt.isin(*codes) if len(codes) > 1 else vt == codes[0]
        if purpose is not None:
            cond = cond & (jp == purpose)
        rules.append((label, cond))
    return classify(rules, DRIVER_TYPE_DEFAULT)


def is_ksi(severity: str | Column = "Accident_Severity") -> Column:
    """Killed or seriously injured: severity 1 (fatal) or 2 (serious). NULL is not KSI."""
    return F.coalesce(col_of(severity).isin(1, 2), F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false); 0 when none."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_or_zero(c: str | Column) -> Column:
    """Sum with NULL values counted as 0; 0 over no rows."""
    return F.coalesce(F.sum(F.coalesce(col_of(c).cast("bigint"), F.lit(0))), F.lit(0)).cast("bigint")
