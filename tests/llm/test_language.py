"""Languages against labels of documents that the model has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riparo.llm.language import identify, learn


def _rows(docs, declared):
    return docs.select(
        F.col("doc_id").alias("id"),
        "text",
        declared.alias("declared"),
        F.col("source").alias("host"),
        F.lit(None).cast("string").alias("suffix"),
    )


def test_held_out_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = docs.where("doc_id % 5 = 0 and length(text) > 200 and lang is not null")
    got = identify(_rows(held, F.lit(None).cast("string")), learn(docs.where("doc_id % 5 != 0")))
    right = got.join(held.select(F.col("doc_id").alias("id"), "lang"), "id")
    assert right.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_label_and_host_decide_where_the_text_does_not(spark):
    words = {"aa": "kal mor tiv", "bb": "sün ĝor pex"}
    rows = [(i, words[lang], lang, f"{lang}.example") for i, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    odd = [(90, "zzz", "bb", "bb.example"), (91, "zzz", "aa", "aa.example"), (92, None, "aa", None), (93, "12 %", None, None)]
    more = spark.createDataFrame(odd, docs.schema)
    model = learn(docs)
    got = {r.id: r.language for r in identify(_rows(docs.union(more), F.col("lang")), model).collect()}
    assert got == {**{r[0]: r[2] for r in rows}, 90: "bb", 91: "aa", 92: None, 93: None}
    assert identify(_rows(docs.limit(0), F.col("lang")), model).count() == 0
    assert identify(_rows(more, F.col("lang")), learn(docs.limit(0))).where("language is null").count() == 4


def test_rare_languages_among_many(spark):
    # Languages made up for the test; the later ones have fewer documents.
    draw = random.Random(3)
    rows = []
    for k in range(130):
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        for _ in range(3 if k < 100 else 2):
            rows.append((len(rows), " ".join(draw.choices(words, k=60)), f"x-{k:03}", None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(2)
    got = identify(_rows(docs, F.lit(None).cast("string")), learn(docs)).collect()
    assert {r.id: r.language for r in got} == {r[0]: r[2] for r in rows}
