"""Sample documents so that sources, languages and topics get their target shares."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riparo.llm.arrays import let
from riparo.session import prepare

SIDES = ("source", "lang", "topic")
TEMPER = 0.7
KEEP = 0.5
#: Topics, and hash classes of words that tell them apart.
TOPICS = 8
CLASSES = 64
# Raking ends when no cell's share moves by more than this in four rounds, or after so many rounds.
STEADY = 1e-5
ROUNDS = 80


def word_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_counts``: how many words of the text fall into each of ``CLASSES`` hash classes."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")
    hashed = HashingTF(numFeatures=CLASSES, inputCol="_words", outputCol="_counts")
    return hashed.transform(docs.withColumn("_words", words)).drop("_words")


def _unusual(counted: DataFrame, usual: DataFrame) -> DataFrame:
    """Adds ``_unusual``: by how much each count exceeds what is usual in the language, in standard deviations."""
    counts, shares = vector_to_array("_counts"), F.col("_usual")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda held, x: held + x)

    def apart(size: Column) -> Column:
        return F.zip_with(counts, shares, lambda n, share: (n - share * size) / F.sqrt(share * size + 1e-9))

    # The last entry keeps texts in which nothing is unusual from having no direction.
    found = F.concat(let(total(counts) / total(shares), apart), F.array(F.lit(1e-3)))
    return counted.join(F.broadcast(usual), "_lang").withColumn("_unusual", array_to_vector(found)).drop("_usual")


def learn_topics(counted: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """What adds ``_topic`` to rows with ``_lang`` and ``_counts``.

    Topics are clusters of texts by the words that they use more or less often
    than other texts in their language.  So they run across languages, and the
    target shares of both can be met together.
    """
    sums = counted.groupBy("_lang").agg(Summarizer.sum(F.col("_counts")).alias("_all"))
    usual = sums.select("_lang", vector_to_array("_all").alias("_usual")).checkpoint()
    if usual.isEmpty():
        return lambda rows: rows.withColumn("_topic", F.lit("0"))
    clusters = KMeans(k=TOPICS, seed=7, distanceMeasure="cosine", featuresCol="_unusual", predictionCol="_topic")
    model = clusters.fit(_unusual(counted, usual).select("_unusual"))
    return lambda rows: model.transform(_unusual(rows, usual)).withColumn("_topic", F.col("_topic").cast("string"))


def mix_weights(cells: DataFrame, temper: float = TEMPER, rounds: int = ROUNDS) -> DataFrame:
    """Rake the token weight of each (source, lang, topic) cell to the marginals.

    The target share of a value is its token share to the power ``temper``,
    rescaled, which lifts rare values.  ``cells`` holds one row per cell.  A
    column ``most`` bounds weights: what a full cell can't take up goes to the
    other cells of its source, language or topic.
    """
    fitted = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy()))
    for side in SIDES:
        share = cells.groupBy(side).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("share"))
        whole = F.broadcast(share.agg(F.sum("share").alias("all")))
        target = share.join(whole).select(side, (F.col("share") / F.col("all")).alias(f"to_{side}"))
        fitted = fitted.join(target, side)
    most = F.col("most") if "most" in cells.columns else F.lit(None)
    fitted = fitted.withColumn("before", F.col("weight")).checkpoint()
    for done in range(1, rounds + 1):
        for side in SIDES:
            held = F.sum("weight").over(Window.partitionBy(side))
            fitted = fitted.withColumn("weight", F.least(most, F.col("weight") * F.col(f"to_{side}") / held))
        if done % 2 == 0 or done == rounds:
            # Small plans, since the driver keeps and revises each as a whole.
            fitted = fitted.checkpoint()
        if done % 4 == 0 or done == rounds:
            moved = fitted.agg(F.max(F.abs(F.col("weight") - F.col("before")))).first()[0]
            if moved is None or moved <= STEADY:
                break
            fitted = fitted.withColumn("before", F.col("weight"))
    return fitted.drop("before")


def sample_mix(docs: DataFrame, keep: float = KEEP) -> DataFrame:
    """Documents drawn with calibrated probabilities, with ``keep_probability``.

    ``keep`` is the share of tokens to aim for; a cell that would need more
    than all its documents gives them all, and others of its source, language
    and topic give more.  A ``keep_probability`` that ``docs`` has is replaced.  Draws follow a hash of doc_id, so a
    rerun picks the same rows.  Null sources and languages form a group each;
    empty texts weigh one token.
    """
    named = {
        "_source": F.coalesce(F.col("source"), F.lit("")),
        "_lang": F.coalesce(F.col("lang"), F.lit("")),
    }
    docs_in = word_counts(docs.withColumns(named))
    tokens = F.greatest(F.lit(1), F.coalesce(F.length("text"), F.lit(0)) / 4)
    counted = docs_in.select("_source", "_lang", "_counts", tokens.alias("_tokens")).checkpoint()
    with_topics = learn_topics(counted)
    cells = (
        with_topics(counted)
        .groupBy("_source", "_lang", "_topic")
        .agg(F.sum("_tokens").alias("tokens"))
        .toDF(*SIDES, "tokens")
        .checkpoint()
    )
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    cells = cells.withColumn("most", F.col("tokens") / (keep * total)) if total else cells
    chance = mix_weights(cells).select(
        *(F.col(s).alias(f"_{s}") for s in SIDES),
        F.least(F.lit(1.0), F.col("weight") * keep * total / F.col("tokens")).alias("_chance"),
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return (
        with_topics(docs_in)
        .join(chance, ["_source", "_lang", "_topic"])
        .where(draw < F.col("_chance"))
        .select(*[c for c in docs.columns if c != "keep_probability"], F.col("_chance").alias("keep_probability"))
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents chosen for the mixture and the probability each had."""
    prepare(spark)
    return sample_mix(spark.read.parquet(f"{root}/documents.parquet")).drop("text")
