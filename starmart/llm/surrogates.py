"""Personal data replaced by surrogates that read alike and keep identities apart.

Every detected entity gets a replacement drawn with a secret key: an address
stays an address, a valid card number stays valid, a name keeps its gender and
script, and each mention keeps its own punctuation and case. One entity is
replaced alike everywhere. Surrogates that two entities would share, or that are
another entity's real data, are drawn again, so different entities stay different.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import fresh_name, record_batches
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Addresses, card and phone numbers all start with a digit, a plus sign or a bracket.
NUMBER = re.compile(r"""(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))
    |(?P<card>(?<!\w)\d{4}(?:[ -]?\d{4}){3}(?!\w))
    |(?P<phone>(?:(?<!\w)\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|(?<!\w)\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w))""", re.VERBOSE)
#: Forms of address and the gender they tell; a name follows them.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Señor": "m",
          "Señora": "f", "Господин": "m", "Госпожа": "f", "Κύριος": "m", "Κυρία": "f"}
LETTERS = re.compile(r"(?:[^\W\d_][\u0300-\u036f]*)+")
#: A part of a name, with apostrophes inside (O'Brien) but without a genitive.
PART = re.compile(rf"{LETTERS.pattern}(?:['’](?![sS]\b){LETTERS.pattern})*")
_TITLE = "|".join(sorted(TITLES, key=len, reverse=True))
PARTICLES = "van von vom zu der den de da di del della la le du dos das ter ten bin ibn al el".split()
_NAME = rf"(?:(?:{'|'.join(PARTICLES)})[ \u00a0-]+)*(?!(?:{_TITLE}|I)\b(?!['’])){PART.pattern}"
NAMED = re.compile(rf"\b({_TITLE})\.?\s+({_NAME}(?:(?:(?<=\b\w)\.)?[ \u00a0]*[ \u00a0-]{_NAME})*)")
#: Syllables of surrogate names by script, with endings of male, female and family names.
NAMES = {
    "latin": ("ba be bo da de do fa ga ka ke la le lo ma me mo na ne no pa ra re ro sa se ta te to va ve".split(),
              {"m": ("n", "ro", "s"), "f": ("na", "lia", "ra"), "family": ("ner", "mond", "ling")}),
    "cyrillic": ("ба бо ва ве го да де до ка ке ла ле ма ме мо на не но па ра ре ро са се та те то".split(),
                 {"m": ("н", "рий", "слав"), "f": ("на", "лия", "ра"), "family": ("енко", "ских", "чук")}),
    "greek": ("βα βε γα δα δε δο κα κε λα λε λο μα με μο να νε νο πα ρα ρε σα σε τα τε το".split(),
              {"m": ("νος", "ρης", "κος"), "f": ("να", "λια", "ρα"), "family": ("ίδης", "άκης", "όπουλος")}),
}
Entity = tuple[int, int, str, str]


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _named(text: str) -> list[Entity]:
    """All mentions of the people whom ``text`` names with a title, also those by one part of the name alone."""
    kinds: dict[str, str] = {}
    found: dict[int, Entity] = {}
    names = []
    for m in NAMED.finditer(text):
        parts: list[re.Match] = []
        for part in PART.finditer(text, *m.span(2)):
            if part[0][0].isupper():
                parts.append(part)
            elif part[0] not in PARTICLES:
                break  # the name is over
        if parts:
            names.append((TITLES[m[1]], parts))
    for gender, parts in sorted(names, key=lambda n: -len(n[1])):  # full names tell which part is which
        for part in parts:
            value = part[0].lower().replace("’", "'")
            kind = f"{_script(value)} {'family' if part is parts[-1] else gender}"
            if len(parts) == 1:
                kind = kinds.get(value, kind)
            if len(value) > 1:  # an initial alone names nobody
                kinds.setdefault(value, kind)
            found[part.start()] = (*part.span(), kind, value)
    for whole in PART.finditer(text) if kinds else ():
        known = whole[0].lower().replace("’", "'") in kinds
        for part in [whole] if known else LETTERS.finditer(text, *whole.span()):
            value = part[0].lower().replace("’", "'")
            if value in kinds and part[0][0].isupper():
                found.setdefault(part.start(), (*part.span(), kinds[value], value))
    return list(found.values())


def find_entities(text: str) -> list[Entity]:
    """``(start, end, kind, value)`` in order; ``value`` is alike for all mentions of one entity."""
    found = [(*m.span(), "email", m.group().lower()) for m in EMAIL.finditer(text)] if "@" in text else []
    for m in NUMBER.finditer(text):
        kind = m.lastgroup
        digits = re.sub(r"\D", "", m.group())
        if kind == "ip" and any(int(x) > 255 for x in m.group().split(".")):
            continue
        found.append((*m.span(), kind, m.group() if kind == "ip" else digits[-10:] if kind == "phone" else digits))
    if any(t in text for t in TITLES):
        found += _named(text)
    kept: list[Entity] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not kept or entity[0] >= kept[-1][1]:
            kept.append(entity)
    return kept


def _check_digit(digits: str) -> str:
    """The Luhn digit that makes ``digits`` a valid card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def draw_surrogate(kind: str, value: str, attempt: int, key: str) -> str:
    """The surrogate of an entity; each further ``attempt`` gives another one."""
    def rng(*parts: object) -> Random:
        return Random(hmac.digest(key.encode(), "\0".join(map(str, parts)).encode(), "sha256"))

    r = rng(kind, value, attempt)
    if kind == "ip":
        return ".".join(str(r.randint(1, 254)) for _ in range(4))
    if kind == "phone":
        return str(r.randint(2, 9)) + "".join(r.choices("0123456789", k=len(value) - 1))
    if kind == "card":
        body = value[0] + "".join(r.choices("0123456789", k=len(value) - 2))
        right = _check_digit(body)
        return body + (right if value[-1] == _check_digit(value[:-1]) else str((int(right) + r.randint(1, 9)) % 10))
    if kind == "email":
        local, _, domain = value.partition("@")
        letters = "abcdefghijklmnopqrstuvwxyz"
        swapped = "".join(r.choice("0123456789") if c.isdigit() else r.choice(letters) if c.isalpha() else c for c in local)
        more = "".join(r.choices(letters, k=attempt))  # short names run out of surrogates
        site = "".join(rng("domain", domain).choices(letters, k=8))
        return f"{swapped}{more}@{site}.example.{domain.rpartition('.')[2]}"
    script, part = kind.split(" ")
    syllables, endings = NAMES[script]
    return "".join(r.choices(syllables, k=2 + r.randint(0, 1) + attempt)) + r.choice(endings[part])


def _like(mention: str, surrogate: str, kind: str) -> str:
    """``surrogate`` in the case and with the punctuation of ``mention``."""
    if kind in ("phone", "card"):
        digits, out = list(surrogate), []
        for c in reversed(mention):
            out.append(digits.pop() if c.isdigit() and digits else c)
        return "".join(reversed(out))
    if kind == "ip":
        return surrogate
    if " " in kind and len(mention) == 1:
        return surrogate[0].upper()
    return surrogate.upper() if mention.isupper() and len(mention) > 1 else surrogate.title() if " " in kind else surrogate


def replace_entities(text: str, key: str, attempts: dict[tuple[str, str], int]) -> tuple[str | None, int]:
    """The text with surrogates and how many there are; None for a text without entities."""
    parts, at, entities = [], 0, find_entities(text)
    for start, end, kind, value in entities:
        surrogate = draw_surrogate(kind, value, attempts.get((kind, value), 0), key)
        parts += [text[at:start], _like(text[start:end], surrogate, kind)]
        at = end
    return "".join([*parts, text[at:]]) if entities else None, len(entities)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, value, attempt, surrogate)`` for ``entities`` (``kind``, ``value``), all surrogates different.

    Of entities with one surrogate the smallest keeps it. Surrogates equal to a
    value that occurs are not used.
    """
    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([draw_surrogate(*x, key) for x in zip(kind, value, attempt, strict=True)], dtype=object)

    known = entities.select("kind", "value").distinct().checkpoint()
    drawn = known.withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "value", "attempt")).checkpoint()
    while True:
        shared = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n"))
        real = known.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clashes = shared.join(real, ["kind", "surrogate"], "left").where("n > 1 or real")
        again = drawn.join(clashes, ["kind", "surrogate"]).where("real or value != owner").select("kind", "value", F.lit(1).alias("more"))
        again = again.checkpoint()
        if again.isEmpty():
            return drawn
        drawn = drawn.join(again, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0)))
        drawn = drawn.withColumn("surrogate", F.when(F.col("more").isNull(), F.col("surrogate")).otherwise(
            draw("kind", "value", "attempt"))).drop("more").checkpoint()


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``; all rows and other columns stay.

    NULL and empty texts stay as they are. A column named ``n_replaced`` is overwritten.
    """
    spark = docs.sparkSession
    row, clashes, new = (fresh_name(docs, c) for c in ("row", "clashes", "new"))
    keyed = docs.withColumn(row, F.xxhash64("text"))

    def list_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *e) for k, t in zip(batch["row"].to_pylist(), batch["text"], strict=True)
                    for e in {e[2:] for e in find_entities(t.as_py())}]
            yield from record_batches({"row": ([r[0] for r in rows], pa.int64()), "kind": ([r[1] for r in rows], pa.string()),
                                       "value": ([r[2] for r in rows], pa.string())})

    path = new_work_dir(spark, "entities")
    (keyed.where("text is not null").select(F.col(row).alias("row"), "text")
     .mapInArrow(list_entities, "row long, kind string, value string").write.parquet(path))
    mentions = spark.read.parquet(path)
    # Most entities keep their first surrogate, which needs no table; only the others travel to their texts.
    redrawn = distinct_surrogates(mentions, key).where("attempt > 0").select("kind", "value", "attempt").checkpoint()

    @F.pandas_udf("text string, n int")
    def replace(texts: pd.Series, redrawn: pd.Series) -> pd.DataFrame:
        done = [replace_entities(t, key, {(x["kind"], x["value"]): x["attempt"] for x in (r if r is not None else ())})
                if t else (None, 0) for t, r in zip(texts, redrawn, strict=True)]
        return pd.DataFrame({"text": pd.Series([d[0] for d in done], dtype=object), "n": [d[1] for d in done]})

    kind = "array<struct<kind: string, value: string, attempt: int>>"
    if redrawn.isEmpty():
        keyed = keyed.withColumn(clashes, F.lit(None).cast(kind))
    else:
        per_text = mentions.distinct().join(redrawn, ["kind", "value"]).groupBy(F.col("row").alias(row)).agg(
            F.collect_list(F.struct("kind", "value", "attempt")).alias(clashes))
        keyed = keyed.join(per_text, row, "left")
    replaced = keyed.withColumn(new, replace("text", clashes))
    others = [F.coalesce(F.col(f"{new}.text"), F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`")
              for c in docs.columns if c != "n_replaced"]
    return replaced.select(*others, F.col(f"{new}.n").alias("n_replaced"))


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """All documents (``doc_id``, ``text``, ``n_replaced``) with surrogates; whoever knows ``key`` can repeat them."""
    return pseudonymize(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
