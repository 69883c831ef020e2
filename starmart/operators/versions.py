"""Operators for versioned records: latest version per key, de-duplication, change history.

Record tables receive the same entity more than once: exact repeats inside an
extract, unchanged re-sends in later extracts and corrections. These operators
collapse or compare such rows with aggregations that combine map-side, so a
key that holds a large share of all rows is reduced inside each input
partition before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ascending_nulls_last(c: str) -> Column:
    # Structs compare field by field with NULL first; putting the NULL flag in
    # front turns that into "ascending, NULLs last" for the value.
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def latest_per_key(df: DataFrame, key: str, latest: str, tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``latest`` value.

    Rows that share the greatest ``latest`` are resolved by ``tiebreak``
    (default: every column in table order), ascending with NULLs last, so the
    choice is deterministic. Exact repeats collapse. Implemented as a single
    ``min`` over an ordering struct, which Spark aggregates partially before
    the shuffle: a key with millions of rows sends one row per input partition.
    """
    tiebreak = list(tiebreak) if tiebreak is not None else list(df.columns)
    rest = [c for c in df.columns if c not in tiebreak]
    latest_first = F.struct(F.col(latest).isNull().alias("n"), (-F.unix_micros(F.col(latest))).alias("v"))
    fields = [latest_first.alias("__latest")] + [_ascending_nulls_last(c).alias(c) for c in tiebreak]
    fields += [F.col(c).alias(c) for c in rest]
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("__best"))
    out = []
    for c in df.columns:
        if c == key:
            out.append(F.col(key))
        elif c in tiebreak:
            out.append(F.col(f"__best.{c}.v").alias(c))
        else:
            out.append(F.col(f"__best.{c}").alias(c))
    return best.select(*out)


def version_rank(columns: Sequence[str], latest: str) -> Column:
    """Ordering struct of a row version: smaller means newer (latest first, then all columns ascending)."""
    latest_first = F.struct(F.col(latest).isNull().alias("n"), (-F.unix_micros(F.col(latest))).alias("v"))
    return F.struct(latest_first.alias("__latest"), *[_ascending_nulls_last(c).alias(c) for c in columns])


def newer_versions(incoming: DataFrame, held: DataFrame | None, key: str, latest: str) -> DataFrame:
    """The best incoming row per key, kept only where it replaces the held row (or the key is new).

    This is the merge rule of an upsert into a table keyed by ``key``: a row
    replaces the held one only when it is newer by ``version_rank``. The rule
    is commutative and idempotent, so merging in any grouping or order, or
    merging the same rows twice, ends in the same table.
    """
    best = latest_per_key(incoming, key, latest)
    if held is None:
        return best
    rank = version_rank(incoming.columns, latest)
    held_rank = held.select(key, rank.alias("__held"))
    joined = best.withColumn("__new", rank).join(held_rank, key, "left")
    return joined.where(F.col("__held").isNull() | (F.col("__new") < F.col("__held"))).select(*incoming.columns)


def latest_per_key_sql(table: str, key: str, latest: str, columns: Sequence[str]) -> str:
    """DuckDB text of ``latest_per_key`` over ``table``, for checking the operator."""
    order = ", ".join(f'"{c}" ASC NULLS LAST' for c in columns)
    return (
        f'SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY "{key}" '
        f'ORDER BY "{latest}" DESC, {order}) AS __rn FROM {table}) WHERE __rn = 1'
    )


def dedupe_records(df: DataFrame, ignore: Sequence[str], first_loaded: str = "Loaded_At") -> DataFrame:
    """One row per distinct combination of the columns not in ``ignore``.

    NULLs count as equal. Adds ``First_Loaded_At`` (earliest ``first_loaded``
    among the copies) and ``Copies`` (number of input rows).
    """
    keep = [c for c in df.columns if c not in ignore]
    return df.groupBy(*keep).agg(
        F.min(first_loaded).alias("First_Loaded_At"),
        F.count(F.lit(1)).alias("Copies"),
    )


def distinct_records(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """The distinct records of a table, load columns left out (NULLs equal)."""
    return df.drop(*ignore).distinct()


def version_changes(df: DataFrame, key: str, loaded: str, ignore: Sequence[str]) -> DataFrame:
    """Change history: one row per received row that differs from the row before it.

    Rows of one key are ordered by ``loaded`` and then every column in table
    order (ascending, NULLs last). Rows whose content (all columns but
    ``ignore``) equals the previous row's produce nothing. Each output row has
    the key, ``loaded``, the other ignored columns of that row and
    ``changed_columns``: the names of the content columns that differ from the
    previous row, sorted; NULL equals NULL.

    Rows that repeat the same content at the same load time sit next to each
    other in that order, so they are first collapsed by an aggregation that
    combines map-side. The remaining versions are numbered in one global order
    by a range-partitioned sort, and each is joined to the version numbered
    just before it: a join on unique positions, so an accident with a very
    long history is spread over many tasks instead of one window.
    """
    from starmart.operators.keys import positional_ids

    content = [c for c in df.columns if c not in ignore]
    others = [c for c in ignore if c != loaded]
    # Within one (content, load time) group the first row in order is the one
    # with the smallest remaining load columns, NULLs last.
    first_of = [F.min(_ascending_nulls_last(c)).alias(c) for c in others]
    collapsed = df.groupBy(*content, loaded).agg(*first_of)
    collapsed = collapsed.select(*content, loaded, *[F.col(f"{c}.v").alias(c) for c in others])
    order = [key, loaded] + [c for c in df.columns if c not in (key, loaded)]
    numbered = positional_ids(collapsed, order, "__pos")
    compared = [c for c in sorted(content) if c != key]
    before = numbered.select((F.col("__pos") + 1).alias("__pos"), F.col(key).alias("__prev_key"),
                             *[F.col(c).alias(f"__prev_{c}") for c in compared])
    paired = numbered.join(before, "__pos", "left")
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    follows = F.coalesce(F.col("__prev_key") == F.col(key), F.lit(False))
    flagged = paired.where(follows).select(key, loaded, *others, changed.alias("changed_columns"))
    return flagged.where(F.size("changed_columns") > 0)
