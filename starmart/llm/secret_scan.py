"""Secrets in every version of every file, scanned once per content.

A ledger remembers which contents were scanned with which version of each rule.
A run addresses every version by the SHA-256 of its text, scans only the pairs
of content and rule version that the ledger lacks, appends them, and joins the
findings back to all paths that ever held the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_work_dir
from starmart.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long the marked group must be.

    Matches are the leftmost, non-overlapping ones; too short ones are dropped
    afterwards. ``hints`` are lower-case strings of which a text must hold one.
    """

    kind: str
    pattern: str
    group: int = 0
    length: int = 0
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Changes with the rule, so that edited rules scan everything again."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
         ("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, ("akia",)),
    # A run is at least 32 long or no secret; the lookbehind starts at the beginning of a run.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("private key",)),
    # These two start at the beginning of a run only, so that long runs are read once.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hints=("eyj",)),
    Rule("url_password", r"(?<![a-z0-9+.-])[a-z0-9+.-]+://[^\s/:@]+:[^\s/@]+@", hints=("://",)),
)
LEDGER = "blob string, versions array<string>, spans array<struct<version: string, start: int, end: int>>"


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(rule version, start, end)`` of all findings, in code points."""
    lower = text.lower()
    found = []
    for rule in rules:
        if not rule.hints or any(h in lower for h in rule.hints):
            found += [(rule.version, *m.span()) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.length]
    return found


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one is started where there is none."""
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``blob`` and ``spans`` instead of ``text``, after adding what is new to the ledger.

    Every row is one version of a file: ``text`` and any columns that name its
    path. NULL counts as the empty text. ``spans`` holds ``start``, ``end`` and
    ``kind``, by start and then in the order of ``rules``.
    """
    spark = versions.sparkSession
    wanted = F.array(*[F.lit(r.version) for r in rules])
    known = open_ledger(spark, ledger_path).groupBy("blob").agg(F.flatten(F.collect_list("versions")).alias("done"))
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    missing = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    todo = blobs.join(known, "blob", "left").select("blob", "text", missing.alias("versions")).where(F.size("versions") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("version", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = []
            for value, versions in zip(batch["text"], batch["versions"].to_pylist(), strict=True):
                found = find_secrets(value.as_py(), tuple(r for r in rules if r.version in versions))
                spans.append([dict(zip(("version", "start", "end"), f, strict=True)) for f in found])
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["versions"], pa.array(spans, pa.list_(span))],
                                             ["blob", "versions", "spans"])

    todo.mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger_path)

    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)])
    findings = (open_ledger(spark, ledger_path).where(F.size("spans") > 0).select("blob", F.explode("spans").alias("s"))
                .where(F.col("s.version").isin([r.version for r in rules])).distinct()
                .select("blob", F.struct("s.start", kinds[F.col("s.version")].alias("rule"), "s.end").alias("s"))
                .groupBy("blob").agg(F.sort_array(F.collect_list("s")).alias("spans")))
    names = F.array(*[F.lit(r.kind) for r in rules])
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                    F.get(names, s["rule"]).alias("kind")))
    rows = versions.withColumn("blob", F.sha2(text, 256)).drop("text")
    return rows.join(findings.select("blob", spans.alias("spans")), "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<start: int, end: int, kind: string>>")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Counts and places of secrets in every document; the ledger is a new one unless named."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, ledger_path or new_work_dir(spark, "secret-ledger"))
    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*[r.kind for r in BASE_RULES])
    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
