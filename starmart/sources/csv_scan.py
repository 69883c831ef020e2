"""Loading headed CSV extracts by column name.

Spark binds a schema given to the CSV reader by position, even with a header,
so a wider or reordered file would silently read the wrong columns. Here every
field is read as text, columns are found by header name (any case), and values
are converted to the declared type strictly: a value that does not convert
stops the job with an error instead of turning into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas

# Header spellings used by older landing files for columns that the
# record tables spell plainly (plain name -> accepted alternatives).
HEADER_ALIASES = {
    "Local_Authority_District": ["Local_Authority_(District)"],
    "Local_Authority_Highway": ["Local_Authority_(Highway)"],
    "First_Road_Class": ["1st_Road_Class"],
    "First_Road_Number": ["1st_Road_Number"],
    "Second_Road_Class": ["2nd_Road_Class"],
    "Second_Road_Number": ["2nd_Road_Number"],
}


class MissingColumnError(ValueError):
    """A required column is not in the input."""


def find_column(columns: Sequence[str], wanted: str) -> str:
    """The input column that names ``wanted``, ignoring case; aliases allowed."""
    by_lower = {c.lower(): c for c in columns}
    for name in [wanted, *HEADER_ALIASES.get(wanted, [])]:
        if name.lower() in by_lower:
            return by_lower[name.lower()]
    raise MissingColumnError(f"required column {wanted!r} not found among {list(columns)}")


def strict_cast(column: Column, sql_type: str, label: str, source_type: str = "string") -> Column:
    """Convert to ``sql_type``; a non-NULL value that does not convert, or loses a fraction, raises."""
    converted = column.try_cast(sql_type)
    failed = column.isNotNull() & converted.isNull()
    if source_type in ("float", "double") or source_type.startswith("decimal"):
        failed = failed | (converted.cast("double") != column.cast("double"))
    message = F.concat(F.lit(f"value of {label} does not convert to {sql_type}: "), column.cast("string"))
    return F.when(failed, F.raise_error(message).cast(sql_type)).otherwise(converted)


def select_by_name(df: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Pick the ``(name, type)`` columns of ``spec`` by name, in spec order, typed strictly."""
    picked = []
    for name, sql_type in spec:
        source = find_column(df.columns, name)
        col = F.col(f"`{source}`")
        source_type = dict(df.dtypes)[source]
        if source_type != sql_type:
            col = strict_cast(col, sql_type, name, source_type)
        picked.append(col.alias(name))
    return df.select(*picked)


# Stands for unquoted empty fields while a file is read, so that quoted ones stay empty texts. No field can be equal to it.
_NO_VALUE = "\0no value\0"


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV file or folder with every field as text; empty fields are NULL, and empty ones in quotes are empty texts.

    Rows with too few or too many fields raise. Spark only notices them when it parses whole rows.
    Texts with line breaks need ``multi_line``, which reads each file in one task.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "FAILFAST")
    reader = reader.option("nullValue", _NO_VALUE).option("emptyValue", "")
    return reader.option("columnPruning", False).option("multiLine", multi_line).option("escape", '"').csv(path)


def scan_csv(spark: SparkSession, path: str, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Load a headed CSV extract by column name into the declared columns."""
    return select_by_name(read_csv_text(spark, path), spec)


def scan_accident_csv(spark: SparkSession, path: str) -> DataFrame:
    """The seventeen accident columns the warehouse uses, from a CSV extract."""
    return scan_csv(spark, path, schemas.WAREHOUSE_ACCIDENT_INPUT)


def scan_vehicle_csv(spark: SparkSession, path: str) -> DataFrame:
    """The six vehicle columns the warehouse uses, from a CSV extract."""
    return scan_csv(spark, path, schemas.WAREHOUSE_VEHICLE_INPUT)


def scan_casualty_csv(spark: SparkSession, path: str) -> DataFrame:
    """The three casualty columns the warehouse uses, from a CSV extract."""
    return scan_csv(spark, path, schemas.WAREHOUSE_CASUALTY_INPUT)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV extract with column types taken from its data.

    Inference costs an extra pass over the file and can damage identifiers
    (digit strings become numbers), so the warehouse loads use declared types;
    this is for exploring new extracts.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )


# Spark type names reported for inferred columns.
INFERRED_TYPE_NAMES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
    "string": "string",
}


def _type_name(dtype: str) -> str:
    # Whole numbers too wide for 64 bits come back as decimals: report them as double.
    if dtype.startswith("decimal"):
        return "double"
    return INFERRED_TYPE_NAMES.get(dtype, "string")


def inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """One row per column of a CSV extract, in header order, with the type inference found."""
    df = read_csv_inferred(spark, path)
    rows = [(name, _type_name(dtype)) for name, dtype in df.dtypes]
    return spark.createDataFrame(rows, "column_name string, inferred_type string")
