"""Find credentials in texts by known forms and by the entropy of their characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.session import prepare

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Strings that look random but are no secrets: placeholders, and one repeated character.
ALLOWED = r"(?i)example|placeholder|changeme|xxxx|^(.)\1*$"
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Least bits per character in a window, by the string's character class; the
# last class that fits counts.  About 95% of random strings of 20 characters
# reach the limits of classes with digits.  Those of letters are higher, as long
# words reach 3.6 and names in program code 3.8.
LIMITS = {
    r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])": 3.75,
    r"^[A-Za-z]+$": 3.8,
    r"^([a-z0-9]+|[A-Z0-9]+)$": 3.45,
    r"^([a-z]+|[A-Z]+)$": 3.6,
    r"^[0-9a-fA-F]+$": 3.05,
    r"^[0-9]+$": 3.2,
}
OTHER_LIMIT = 3.9


def _found(text: Column, pattern: str, kind: str) -> Column:
    """All matches in order as (start, end, kind, value), in code points.

    The text between matches gives each match's place.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    placed = F.aggregate(
        F.arrays_zip(hits.alias("hit"), F.slice(gaps, 1, F.size(hits)).alias("gap")),
        F.struct(
            F.lit(0).alias("at"),
            F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("out"),
        ),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
            F.concat(
                acc["out"],
                F.array(
                    F.struct(
                        (acc["at"] + F.length(x["gap"])).alias("start"),
                        (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                        F.lit(kind).alias("kind"),
                        x["hit"].alias("value"),
                    )
                ),
            ).alias("out"),
        ),
    )["out"]
    return F.when(text.rlike(pattern), placed).otherwise(
        F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    )


def _top_entropy(value: Column) -> Column:
    """Highest Shannon entropy of any window of ``value``.

    One pass: the sum of c*log2(c) over character counts changes only by the
    character that enters and the one that leaves.
    """

    def part(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))

    def count(text: Column, ch: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, ch, F.lit("")))

    def step(acc: Column, ch: Column) -> Column:
        full = F.length(acc["win"]) == WINDOW
        first = F.substring(acc["win"], 1, 1)
        gone = count(acc["win"], first)
        total = F.when(full, acc["sum"] - part(gone) + part(gone - 1)).otherwise(acc["sum"])
        win = F.when(full, F.substring(acc["win"], 2, WINDOW)).otherwise(acc["win"])
        had = count(win, ch)
        total = total - part(had) + part(had + 1)
        bits = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        return F.struct(
            F.concat(win, ch).alias("win"),
            total.alias("sum"),
            F.when(F.length(win) == WINDOW - 1, F.greatest(acc["top"], bits))
            .otherwise(acc["top"])
            .alias("top"),
        )

    start = F.struct(F.lit("").alias("win"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("top"))
    return F.aggregate(F.split(value, ""), start, step)["top"]


def _random(x: Column) -> Column:
    limit = F.lit(OTHER_LIMIT)
    for pattern, least in LIMITS.items():
        limit = F.when(x["value"].rlike(pattern), F.lit(least)).otherwise(limit)
    return ~x["value"].rlike(ALLOWED) & (_top_entropy(x["value"]) >= limit)


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document the spans of known credential forms and of random strings.

    Null text counts as empty and gives no spans; every input row gives a row.
    Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(
        _found(text, ASSIGN, "assign"),
        lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 2)) >= 8,
    )
    spans = docs.select(
        "doc_id",
        assigned.alias("assigns"),
        _found(text, ACCESS, "access").alias("accesses"),
        _found(text, HEX, "hex").alias("hexes"),
        F.filter(_found(text, CANDIDATE, "entropy"), _random).alias("extra"),
    )

    # Spans order by start, then in the order the kinds are listed.
    def ordered(*parts: str) -> Column:
        ranked = [
            F.transform(
                F.col(p),
                lambda x, k=k: F.struct(x["start"], F.lit(k).alias("rank"), x["end"], x["kind"]),
            )
            for k, p in enumerate(parts)
        ]
        return F.array_sort(F.concat(*ranked))

    return spans.select(
        "doc_id",
        F.size("assigns").cast("long").alias("n_assign"),
        F.size("accesses").cast("long").alias("n_access"),
        F.size("hexes").cast("long").alias("n_hex"),
        _joined(ordered("assigns", "accesses", "hexes")).alias("base"),
        _joined(ordered("assigns", "accesses", "hexes", "extra")).alias("spans"),
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document."""
    prepare(spark)
    found = secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans"
    )
