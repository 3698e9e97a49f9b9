"""The whole pipeline on small and on odd tables, stage by stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_stages_keep_the_columns_and_add_no_rows(spark, scratch, request, tables):
    root = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kinds = docs.dtypes
    for number, (name, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{scratch}/{number}")
        kept = spark.read.parquet(f"{scratch}/{number}")
        assert 0 < kept.count() <= docs.count(), name
        if number < len(pipeline.STAGES) - 1:
            assert kept.dtypes == kinds, name
        docs = kept


def test_null_and_repeated_ids_and_further_columns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("length(text) > 500").limit(60)
    long = docs.first().text
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long")).withColumns({"language": F.lit("x"), "row": F.lit(1)})
    kept = pipeline.known_language(spark, nameless, root)
    assert kept.columns == list(pipeline.COLUMNS) and kept.count() > 50
    rows = [(5, long), (5, long), (3, long + " more"), (None, long), (5, "another text of a few words"), (None, None), (None, "")]
    copies = spark.createDataFrame([(*r, "a", "b", 0, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, row int")
    left = pipeline.single_documents(spark, copies, root).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[-4:]) for r in left) == [(0, ""), (0, ""), (3, "more"), (5, "ords")]
