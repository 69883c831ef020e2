"""Structured Streaming jobs over arriving record extracts.

Each job reads a stream of record rows (any streaming source whose files or
offsets deliver the extracts in ``Loaded_At`` order; several extracts may
share a micro-batch) and writes its output through an ``EpochLog``: every
micro-batch commits its rows once under its batch id, so a batch replayed
after a failure is skipped, and the query checkpoint records source progress
and operator state. Stopping after any batch and starting again with the
same checkpoint and output folders continues without loss or repeats.

* ``stream_current_accidents``  upsert: each batch appends the accidents it
  adds or replaces to a table keyed by accident
* ``stream_casualty_means``     de-duplicates records in the state store and
  keeps exact running sums per accident, which give its means
* ``stream_validate_extracts``  routes rows to clean and quarantine sinks
* ``stream_daily_counts_watermark`` counts rows per force and day, dropping
  rows behind a watermark that advances extract by extract
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions import dates
from starmart.operators.joins import broadcast_if_small
from starmart.operators.versions import latest_per_key, newer_versions
from starmart.plans.maintenance import load_span, rivals
from starmart.plans.quality import split_accidents
from starmart.sources.epoch_log import EpochLog

KEY = "Accident_Index"


def read_extract_stream(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing under ``landing_dir``, oldest first, ``files_per_trigger`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _query_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    """The id that Spark gave to the query of a checkpoint; None for a new checkpoint."""
    try:
        return spark.read.schema("id string").json(f"{checkpoint_dir}/metadata").first()["id"]
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _start(df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], log: EpochLog, checkpoint_dir: str,
           run_once: bool) -> StreamingQuery:
    """Start a query whose ``sink`` appends to ``log``.

    Another checkpoint would number its batches from 0 again, and the log would
    take them for repeats. Such a start is an error.
    """
    spark = df.sparkSession
    writer = log.last_writer()
    if writer is not None and writer != _query_id(spark, checkpoint_dir):
        raise ValueError(f"{log.root} was written with another checkpoint than {checkpoint_dir}; use a new output folder")

    def write(batch: DataFrame, batch_id: int) -> None:
        log.writer = log.writer or _query_id(spark, checkpoint_dir)
        sink(batch, batch_id)

    stream = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if run_once:
        stream = stream.trigger(availableNow=True)
    return stream.start()


# ---------------------------------------------------------------- current accidents

def stream_current_accidents(rows: DataFrame, output_dir: str, checkpoint_dir: str,
                             run_once: bool = True) -> StreamingQuery:
    """Keep the current version of every accident; each batch appends the accidents it adds or replaces.

    A batch is compared only with held rows that can be newer than its own, so
    its cost and memory follow the batch and not the size of the table.
    """
    log = EpochLog(rows.sparkSession, output_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in log.committed_steps():
            span = load_span(batch)
            changes = newer_versions(batch, rivals(log, batch, span), KEY, "Loaded_At")
            log.append(batch_id, {"changes": changes}, newest=span["newest"])

    return _start(rows, "append", sink, log, checkpoint_dir, run_once)


def current_accidents_result(spark: SparkSession, output_dir: str) -> DataFrame | None:
    changes = EpochLog(spark, output_dir).read("changes")
    return None if changes is None else latest_per_key(changes.drop("__step"), KEY, "Loaded_At")


# ---------------------------------------------------------------- casualty means

def stream_casualty_means(rows: DataFrame, output_dir: str, checkpoint_dir: str,
                          run_once: bool = True) -> StreamingQuery:
    """Running per-accident means over distinct casualty records.

    The state store remembers the records received. Each batch appends the sums
    of its new records per accident, and all sums together give the means.
    """
    content = [c for c in rows.columns if c not in schemas.LOAD_COLUMNS]
    log = EpochLog(rows.sparkSession, output_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_id, {"sums": batch.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("Age_of_Casualty").alias("ages"), F.count("Age_of_Casualty").alias("aged"),
            F.sum("Casualty_Severity").alias("severities"), F.count("Casualty_Severity").alias("rated"),
        )})

    return _start(rows.dropDuplicates(content), "append", sink, log, checkpoint_dir, run_once)


def casualty_means_result(spark: SparkSession, output_dir: str) -> DataFrame | None:
    sums = EpochLog(spark, output_dir).read("sums")
    if sums is None:
        return None
    return sums.groupBy(KEY).agg(
        F.sum("records").alias("records"),
        F.try_divide(F.sum("ages"), F.sum("aged")).alias("Average_Casualty_Age"),
        F.try_divide(F.sum("severities"), F.sum("rated")).alias("Average_Casualty_Severity"),
    )


# ---------------------------------------------------------------- validation

def stream_validate_extracts(rows: DataFrame, output_dir: str, checkpoint_dir: str,
                             run_once: bool = True) -> StreamingQuery:
    """Check rows on arrival: rows without reasons to the clean sink, the rest with reasons to quarantine."""
    log = EpochLog(rows.sparkSession, output_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Reading a batch once for each sink costs less than caching all its columns.
        clean, quarantine = split_accidents(batch)
        log.append(batch_id, {"clean": clean, "quarantine": quarantine})

    return _start(rows, "append", sink, log, checkpoint_dir, run_once)


def validated_result(spark: SparkSession, output_dir: str) -> DataFrame:
    log = EpochLog(spark, output_dir)
    keep = ["Accident_Index", "Loaded_At", "Source_File"]
    parts = []
    clean = log.read("clean")
    if clean is not None:
        parts.append(clean.select(*keep, F.array().cast("array<string>").alias("reasons")))
    quarantine = log.read("quarantine")
    if quarantine is not None:
        parts.append(quarantine.select(*keep, "reasons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- watermark counts

WATERMARK_DAYS = 120


def stream_daily_counts_watermark(rows: DataFrame, output_dir: str, checkpoint_dir: str,
                                  delay_days: int = WATERMARK_DAYS, run_once: bool = True) -> StreamingQuery:
    """Accidents per police force and accident day, dropping rows behind the watermark.

    The watermark in force for an extract is the latest event date of all
    earlier extracts minus ``delay_days``. Within a micro-batch the extracts
    are ordered by first load time and name and the watermark advances from
    one to the next, so the result does not depend on how many extracts a
    micro-batch holds. The latest event date so far is kept per extract in
    the output log; late rows are counted per batch.
    """
    spark = rows.sparkSession
    log = EpochLog(spark, output_dir)
    # Batches are cached, so they keep only the columns that are counted or tell the order of extracts.
    dated = rows.select("Police_Force", "Loaded_At", "Source_File", dates.strict_date("Date").alias("event_date"))
    dated = dated.where(F.col("event_date").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id in log.committed_steps():
            return
        batch = batch.persist()
        extracts = batch.groupBy("Source_File").agg(F.min("Loaded_At").alias("first_loaded"),
                                                    F.max("event_date").alias("max_event_date"))
        # An extract may come in several files and batches: its own dates never count as earlier ones.
        seen = log.read("extracts")
        known = extracts if seen is None else extracts.unionByName(seen.select(extracts.columns)).groupBy("Source_File").agg(
            F.min("first_loaded").alias("first_loaded"), F.max("max_event_date").alias("max_event_date"))
        # One row per extract; the running maximum is over that small frame.
        order = Window.orderBy("first_loaded", "Source_File").rowsBetween(Window.unboundedPreceding, -1)
        marks = known.withColumn("watermark", F.date_sub(F.max("max_event_date").over(order), delay_days))
        # Broadcast after a size check.
        judged = batch.join(broadcast_if_small(marks.select("Source_File", "watermark"), 1_000_000), "Source_File")
        late = F.col("watermark").isNotNull() & (F.col("event_date") < F.col("watermark"))
        counts = judged.where(~late).groupBy("Police_Force", "event_date").agg(F.count(F.lit(1)).alias("accidents"))
        dropped = judged.where(late).agg(F.count(F.lit(1)).alias("late_rows"))
        log.append(batch_id, {"counts": counts, "late": dropped,
                              "extracts": extracts})
        batch.unpersist()

    return _start(dated, "append", sink, log, checkpoint_dir, run_once)


def daily_counts_result(spark: SparkSession, output_dir: str) -> DataFrame | None:
    counts = EpochLog(spark, output_dir).read("counts")
    if counts is None:
        return None
    return counts.groupBy("Police_Force", "event_date").agg(F.sum("accidents").cast("bigint").alias("accidents"))


def late_rows_dropped(spark: SparkSession, output_dir: str) -> int:
    late = EpochLog(spark, output_dir).read("late")
    return 0 if late is None else int(late.agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0])


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _content(table: str) -> str:
    return ", ".join(f'"{c}"' for c in schemas.content_columns(table))


STREAM_CASUALTY_MEANS_SQL = f"""
SELECT Accident_Index, count(*) AS records, avg(Age_of_Casualty) AS Average_Casualty_Age,
       avg(Casualty_Severity) AS Average_Casualty_Severity
FROM (SELECT DISTINCT {_content('casualties')} FROM casualties) GROUP BY Accident_Index
"""

STREAM_DAILY_COUNTS_WATERMARK_SQL = f"""
WITH d AS (SELECT *, CASE WHEN regexp_full_match("Date", '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                          AND right("Date", 4) <> '0000'
                          THEN try_strptime("Date", '%d/%m/%Y')::DATE END AS event_date FROM accidents),
v AS (SELECT * FROM d WHERE event_date IS NOT NULL),
x AS (SELECT Source_File, min(Loaded_At) AS first_loaded, max(event_date) AS mx FROM v GROUP BY Source_File),
w AS (SELECT Source_File, max(mx) OVER (ORDER BY first_loaded, Source_File
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {WATERMARK_DAYS} DAY
             AS watermark FROM x)
SELECT Police_Force, event_date, count(*) AS accidents
FROM v JOIN w USING (Source_File)
WHERE w.watermark IS NULL OR v.event_date >= CAST(w.watermark AS DATE)
GROUP BY Police_Force, event_date
"""
