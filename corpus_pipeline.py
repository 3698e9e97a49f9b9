"""Turn raw documents into a training mixture, stage by stage.

Each stage takes (spark, docs, root) and returns the documents it keeps; its
result is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.llm.jaccard import jaccard_groups
from riparo.llm.language import identify, learn
from riparo.llm.lines import drop_repeated_lines
from riparo.llm.mixing import sample_mix
from riparo.llm.phrases import cut_phrases
from riparo.session import prepare, run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def _row() -> Column:
    """What tells rows apart where doc_ids are null or repeated; the same on every reading."""
    return F.xxhash64("doc_id", "text", "lang", "source")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told; ``lang`` becomes that language.

    Texts without letters and those torn between languages go.
    """
    docs = docs.select(*COLUMNS)
    rows = docs.select(
        _row().alias("id"),
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("host"),
        F.lit(None).cast("string").alias("suffix"),
    )
    found = identify(rows, learn(docs)).where("probability >= 0.5")
    best = found.groupBy(F.col("id").alias("row")).agg(F.max("language").alias("language"))
    return _documents(docs.withColumn("row", _row()).join(best, "row").withColumn("lang", F.col("language")))


def single_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those left without text go."""
    return _documents(drop_repeated_lines(docs).where("n_removed = 0 or length(trim(text)) > 0"))


def single_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Null doc_ids come last.  Of rows that are equal in all but length, one stays.
    """
    docs = docs.select(*COLUMNS).withColumn("row", _row())
    groups = jaccard_groups(docs.select(F.col("row").alias("doc_id"), "text"), length=5, percent=80)
    groups = groups.groupBy(F.col("doc_id").alias("row"), "component_id").agg(F.count("*").alias("times")).checkpoint()
    # Only rows with company need a look at their doc_id.
    shared = groups.groupBy("component_id").agg(F.sum("times").alias("n")).where("n > 1").select("component_id")
    members = groups.join(shared, "component_id").join(docs.select("row", "doc_id").distinct(), "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(order)["row"].alias("row")).select("row")
    alone = docs.join(members.select("row"), "row", "left_anti")
    return _documents(alone.union(docs.join(first, "row", "left_semi").dropDuplicates(["row"])))


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with passages of the benchmark cut out."""
    return _documents(cut_phrases(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return sample_mix(docs)


STAGES = [
    ("language", known_language),
    ("lines", single_lines),
    ("near copies", single_documents),
    ("benchmarks", without_benchmarks),
    ("mixture", mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    prepare(spark)
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
