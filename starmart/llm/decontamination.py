"""Benchmark questions inside documents, also with other names, numbers and units.

Texts are reduced to templates: names, numbers and units become typed
placeholders. Windows of eight template words are hashed and joined with those
of the benchmark. Where a window holds placeholders, the values behind them must
correspond: one value of the question stands for one value of the document
throughout, as it does in a question that was given new numbers. Questions of
fewer words are searched for as they are.

Everything here is a Spark expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import fresh_name, text_key
from starmart.operators.joins import broadcast_if_small
from starmart.session import ensure_checkpointing
from starmart.sources.tables import read_table

WINDOW = 8
#: Placeholders are letters that texts hardly use, so that each still counts as one word.
NAME, NUMBER, UNIT = "ᵖ", "ⁿ", "ᵘ"
#: Units of measure and currencies, as they follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yards mi mile miles mg g kg t lb lbs oz ml l litre litres liter "
         "liters gal gallons s sec seconds min minutes h hr hours day days week weeks month months year years "
         "mph kmh percent usd eur gbp dollars euros pounds cents degrees").split()
NOT_WORDS = r"[^\p{L}\p{N}]+"


def _template(text: Column) -> Column:
    # A capital inside a sentence marks a name. It is tested first, as capitals are rare.
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},] .)\p{Ll}+", NAME)
    numbered = F.lower(F.regexp_replace(named, r"\p{N}+", NUMBER))
    return F.regexp_replace(numbered, rf"(?<={NUMBER} ?)\b(?:{'|'.join(UNITS)})\b", UNIT)


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, NOT_WORDS, " ")), " ")


def _windows(words: Column, window: int) -> Column:
    """Hashes of all windows of ``words``; shorter texts have none."""
    last = F.size(words) - window
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(last >= 0, hashes)


def _hashed_windows(texts: DataFrame, key: str, text: Column, window: int) -> DataFrame:
    """All windows of ``window`` words as ``(key, at, hash)``."""
    words = texts.select(key, _words(text).alias("words"))
    return words.select(key, F.posexplode(_windows(F.col("words"), window)).alias("at", "hash"))


def _votes(pairs: Column) -> Column:
    """``pairs`` (``at``, ``asked``, ``given``) with a ``rank``: how often the given value stands for the asked one,
    then whether it is unchanged."""
    return F.transform(pairs, lambda p: F.struct(p["at"].alias("at"), p["asked"].alias("asked"), F.struct(
        F.size(F.filter(pairs, lambda q: (q["asked"] == p["asked"]) & (q["given"] == p["given"]))).alias("times"),
        (p["asked"] == p["given"]).alias("same"), p["given"].alias("given")).alias("rank")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.3, window: int = WINDOW) -> DataFrame:
    """Which documents hold which benchmark items: ``(key, doc_id, item_id, windows, share)``.

    ``docs`` has ``doc_id``, ``text`` and the text's ``key``; ``benchmark`` has
    ``item_id`` and ``text``. A pair is found when ``min_share`` of the item's
    windows stand in the document with corresponding values. Where one value of
    the item meets several in the document, the most frequent of them counts, and
    only windows with another are dropped. Items shorter than ``window`` words
    must stand there word for word, in any case. NULL texts and texts without
    words match nothing. Items with equal ids are one item if their texts are
    equal, too.
    """
    ensure_checkpointing(docs.sparkSession)
    items = benchmark.select("item_id", "text").where("text is not null").distinct().select(
        "item_id", "text", text_key().alias("item"), _words(F.lower("text")).alias("item_words"),
        _words(_template(F.col("text"))).alias("item_template")).where("item_words[0] != ''")
    size = F.size("item_words")
    template, plain = _template(F.col("text")), F.lower("text")
    wanted, offered = _hashed_windows(items, "item", template, window), _hashed_windows(docs, "key", template, window)
    # Lengths below the window: at most window - 1 numbers.
    for n in sorted(r["n"] for r in items.where(size < window).select(size.alias("n")).distinct().collect()):
        wanted = wanted.unionAll(_hashed_windows(items.where(size == n), "item", plain, n))
        offered = offered.unionAll(_hashed_windows(docs, "key", plain, n))
    wanted = wanted.withColumnRenamed("at", "item_at").distinct()

    # Windows of one shift belong to one passage. Few texts get this far; their words are looked at again.
    passages = offered.join(broadcast_if_small(wanted, 2_000_000), "hash").groupBy(
        "key", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("found")).checkpoint()
    both = (docs.select("key", "doc_id", "text").join(broadcast_if_small(passages, 200_000), "key")
            .join(items.drop("text"), "item").withColumn("words", _words(F.lower("text"))))
    width, exact = F.least(F.lit(window), size), size < window
    covered = F.array_distinct(F.flatten(F.transform("found", lambda i: F.sequence(i, i + width - 1))))
    slots = F.filter(covered, lambda i: exact | F.get("item_template", i).rlike(f"[{NAME}{NUMBER}{UNIT}]"))
    # The words are named twice, so that Spark works them out once per text and not once per slot.
    pairs = F.when(F.size("words") > 0, F.transform(slots, lambda i: F.struct(
        i.alias("at"), F.get("item_words", i).alias("asked"), F.get("words", i + F.col("shift")).alias("given"))))
    both = both.withColumn("pairs", pairs).drop("text", "words").withColumn("votes", _votes(F.col("pairs")))
    conflicts = F.filter("votes", lambda v: (exact & ~v["rank"]["same"]) | F.exists(
        "votes", lambda w: (w["asked"] == v["asked"]) & (w["rank"] > v["rank"])))
    both = both.withColumn("conflicts", F.transform(conflicts, lambda v: v["at"]))
    sound = F.filter("found", lambda i: ~F.exists("conflicts", lambda c: c.between(i, i + width - 1)))
    return (both.groupBy("key", "doc_id", "item_id", "item", (size - width + 1).alias("total"))
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list(sound)))).alias("windows"))
            .withColumn("share", F.col("windows") / F.col("total")).where(F.col("share") >= min_share)
            .select("key", "doc_id", "item_id", "windows", "share"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the share of the item found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", text_key().alias("key"))
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("key").distinct()


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay, and so do NULL texts."""
    key = fresh_name(docs, "key")
    keyed = docs.withColumn(key, text_key())
    leaks = find_leaks(keyed.select(F.col(key).alias("key"), "doc_id", "text"), benchmark).select(F.col("key").alias(key))
    return keyed.join(leaks.distinct(), key, "left_anti").select(*docs.columns)
