"""Personal data in texts, found with SQL functions alone: patterns, checksums, and words nearby.

Patterns use possessive repeats and start at the first character of a run, so they stay linear on very long words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: By kind: how sure a span is by itself, and the words before it that make it surer.
CERTAINTY = {
    "email": (0.9, "mail|contact|write"),
    "ip": (0.6, "ip|address|host|server"),
    "card": (0.8, "card|visa|credit|payment"),
    "phone": (0.8, "phone|tel|call|mobile|fax"),
    "iban": (0.9, "iban|account|bank"),
    "national_id": (0.4, "ssn|social|security|tax|identity"),
}
BASE_KINDS = ["email", "ip", "card", "phone"]
NEARBY = 40
BLOCK = 256
PIECE = 4_096  # characters of a text that are searched for words nearby at once


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others: from the right, every second digit counts double."""
    value = lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda sum_, i: sum_ + F.floor(value(i) / 10).cast("int") + value(i) % 10)
    return total % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters last and letters as 10 to 35."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    code = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(moved, ""), F.lit(0),
                       lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(code(c) > 9, 100).otherwise(10) + code(c)) % 97)) == 1


def _valid(kind: str, hit: Column) -> Column:
    digits = _digits(hit)
    if kind == "ip":
        return hit.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod_97(F.regexp_replace(hit, " ", ""))
    return F.lit(True)


def _with_starts(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Adds ``<kind>_starts`` for each list of hits: each starts after all hits, and all text between them, before it.

    SQL functions have no running sum, and growing a list by one copies it. So sums run over blocks of hits, and within
    each block: copying stays small beside the text, however many hits it has. Each step is a column of its own, since
    Spark would work out an expression inside a function over a list again for every element.
    """
    def running(sizes: Column, first: Column) -> Column:
        return F.aggregate(sizes, F.array(first), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def add(df: DataFrame, name: str, make) -> DataFrame:
        return df.select("*", *[make(k).alias(f"{k}_{name}") for k in patterns])

    zero = F.lit(0).cast("long")
    col = lambda k, name: F.col(f"{k}_{name}")
    texts = add(texts, "gaps", lambda k: F.when(F.size(k) > 0, F.transform(F.slice(F.split("text", patterns[k], -1), 1, F.size(k)), lambda g: F.length(g).cast("long")))
                .otherwise(F.array().cast("array<bigint>")))
    texts = add(texts, "sizes", lambda k: F.zip_with(col(k, "gaps"), k, lambda g, hit: g + F.length(hit)))
    texts = add(texts, "blocks", lambda k: F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(col(k, "sizes")) - 1, F.lit(0)) / BLOCK).cast("int")),
                                                       lambda i: F.slice(col(k, "sizes"), i * BLOCK + 1, BLOCK)))
    texts = add(texts, "before", lambda k: running(F.transform(col(k, "blocks"), lambda b: F.aggregate(b, zero, lambda a, n: a + n)), zero))
    texts = add(texts, "places", lambda k: F.flatten(F.zip_with(
        col(k, "blocks"), F.slice(col(k, "before"), 1, F.size(col(k, "blocks"))), lambda b, n: F.slice(running(b, n), 1, F.size(b)))))
    return add(texts, "starts", lambda k: F.zip_with(col(k, "places"), col(k, "gaps"), lambda n, g: n + g))


def _spans(kind: str, order: int) -> Column:
    """Valid matches with their place."""
    hits = F.col(kind)
    placed = F.zip_with(F.col(f"{kind}_starts"), hits, lambda start, hit: F.struct(start.alias("start"), (start + F.length(hit)).alias("stop"), hit.alias("hit")))
    sure, words = CERTAINTY[kind]

    def scored(x: Column) -> Column:
        begin = F.greatest(F.lit(0), x["start"] - NEARBY).cast("int")
        piece = F.element_at("pieces", F.floor(begin / PIECE).cast("int") + 1)
        near = F.lower(F.substring(piece, begin % PIECE + 1, x["start"].cast("int") - begin)).rlike(rf"(?<![a-z])(?:{words})")
        return F.struct(x["start"].cast("long").alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                        x["stop"].cast("long").alias("stop"),
                        F.when(near, F.lit(min(1.0, sure + 0.3))).otherwise(F.lit(sure)).alias("score"))

    found = F.transform(F.filter(placed, lambda x: _valid(kind, x["hit"])), scored)
    return F.when(F.size(hits) > 0, found).otherwise(F.array().cast("array<struct<start:bigint,order:int,kind:string,stop:bigint,score:double>>"))


def find_personal_data(documents: DataFrame, min_score: float = 0.65) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``start``, ``kind``, ``stop`` (exclusive) and ``score``, in characters.

    E-mail and IP addresses, payment cards (with a right Luhn digit) and international phone numbers are always
    listed. Account numbers (IBAN, right modulo 97) and national ids are added if their score, which words nearby
    raise, is at least ``min_score`` and they don't overlap the others. A null or empty text has no spans.
    """
    patterns = dict(zip(CERTAINTY, (EMAIL, IP, CARD, PHONE, IBAN, NATIONAL_ID)))
    marks = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}
    text = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    every = lambda kind: F.regexp_extract_all("text", F.lit(patterns[kind]), F.lit(0))
    none = F.array().cast("array<string>")
    hits = text.select("*", *[(F.when(F.contains("text", F.lit(marks[k])), every(k)).otherwise(none) if k in marks else every(k)).alias(k) for k in patterns])
    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.length("text") / PIECE).cast("int")), lambda i: F.substring("text", i * PIECE + 1, F.lit(PIECE + NEARBY)))
    hits = hits.select("*", pieces.alias("pieces"))
    spans = _with_starts(hits, patterns).select("doc_id", *[_spans(kind, i).alias(kind) for i, kind in enumerate(patterns)])
    base = F.concat(*BASE_KINDS)
    more = F.filter(F.concat("iban", "national_id"), lambda x: (x["score"] >= min_score) & ~F.exists(
        F.col("base"), lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"])))
    return (spans.select("doc_id", base.alias("base"), "iban", "national_id")
            .select("doc_id", F.transform(F.array_sort(F.concat("base", more)), lambda x: F.struct(
                x["start"].alias("start"), x["kind"].alias("kind"), x["stop"].alias("stop"), x["score"].alias("score"))).alias("spans")))
