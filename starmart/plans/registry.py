"""A lasting registry of driver keys.

The ``Driver_ID`` of the star schema is a position in a sort, so a late record
renumbers all that follow it. Downstream tables that must keep their keys use
this registry instead: each vehicle record gets its ID once, with the first
extract that holds it, and new extracts only add rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import positional_ids
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

RECORD = schemas.content_columns("vehicles")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PERSISTENT_DRIVER_KEYS_SQL = f"""
WITH extracts AS (
  SELECT Source_File, row_number() OVER (ORDER BY min(Loaded_At), Source_File) AS arrival FROM vehicles GROUP BY Source_File),
records AS (
  SELECT {', '.join(RECORD)}, min(arrival) AS arrival FROM vehicles JOIN extracts USING (Source_File) GROUP BY ALL)
SELECT {', '.join(RECORD)},
       row_number() OVER (ORDER BY arrival, {', '.join(f'{c} ASC NULLS LAST' for c in RECORD)}) - 1 AS Driver_ID,
       Source_File AS First_Source_File
FROM records JOIN extracts USING (arrival)
"""
