"""Mixing sources to target weights by weighted random order and token budgets.

Works on DataFrame expressions only. Every source gets a word budget. A source
that is smaller than its budget is first taken whole, as often as it fits
(complete epochs); the rest of the budget goes to documents in the order of
Efraimidis-Spirakis keys: an exponential random number divided by the document's
quality weight, so better documents tend to come first.

A running sum over a whole source would put a large source into one task. Keys
are therefore cut into ranges, the ranges are summed first, and only the one
range in which the budget ends is sorted. What each source then needs is a single
number, the last key that is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.llm.common import read_documents, written
from surveyframe.operators.joins import small_side

SEED = 17
MAX_EPOCHS = 3
DOCS_IN_RANGE = 5_000
WORDS = r"[^\x20\x09-\x0D]+"


def size_in_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")


def quality_weight() -> Column:
    """Weight between 0.1 and 1, lower the more markup characters a text has per word."""
    text = F.coalesce("text", F.lit(""))
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))
    return F.greatest(F.lit(0.1), 1 - marks / (1 + F.length(text) / 6))


def order_key(weight: Column, seed: int = SEED) -> Column:
    """Exponential random number over ``weight``; the same document always gets the same one."""
    bits = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 52) - 1))
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / weight


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` words to ``sources`` (``source``, ``source_size``, one row each).

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share the
    size of all. No target exceeds three times its source; the excess goes to the
    others by weight. That is the level at which the sum of all
    ``least(weight * level, 3 * size)`` equals the total. Runs over one row per
    source, in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    ranked = ranked.withColumn("most", MAX_EPOCHS * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = ranked.withColumn("level", left / weights)
    target = F.least(F.col("weight") * F.max("level").over(every), F.col("most").cast("double"))
    return levels.withColumn("target", target).drop("weight", "most", "level")


def plan_mix(spark: SparkSession, sized: DataFrame) -> DataFrame:
    """For each source its size, target, complete ``epochs`` and ``last_key``, the last key of the fractional one.

    ``sized`` has ``source``, ``size`` and ``key`` of every document. The document
    at the end of a budget is taken if that brings the source nearer its target.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    plan = source_targets(totals).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = written(spark, plan.withColumn("ranges", F.ceil(F.col("docs") / DOCS_IN_RANGE)), "mix-plan")

    spread = F.floor(F.col("ranges") * (1 - F.exp(-F.col("key"))))  # grows with the key, about even
    named = small_side(plan.select(F.col("source").alias("own"), "ranges", "rest"))
    ranged = sized.join(named, F.col("source").eqNullSafe(F.col("own"))).withColumn("range", spread)
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
    running = F.sum("held").over(Window.partitionBy("source").orderBy("range"))
    ends = sums.withColumn("before", running - F.col("held"))
    ends = ends.where("before < rest AND before + held >= rest").groupBy("source").agg(F.min(F.struct("range", "before")).alias("end"))
    ends = small_side(ends.select(F.col("source").alias("ending"), "end.range", "end.before").withColumnRenamed("range", "at"))

    last = ranged.join(ends, F.col("source").eqNullSafe(F.col("ending")) & (F.col("range") == F.col("at")))
    sofar = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "size"))
    last = last.withColumn("taken", sofar - F.col("size") / 2 <= F.col("rest"))
    # Without a document taken in the last range, the keys end just below its first.
    last = last.groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("key"))), F.min("key") * (1 - 1e-12)).alias("last_key")
    )
    last = last.withColumnRenamed("source", "ending")
    return plan.join(last, F.col("source").eqNullSafe(F.col("ending")), "left").select(
        "source", "source_size", "target", "epochs", "last_key"
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with ``source`` and ``key``) with their source's plan and ``copies``, how often each is taken."""
    plan = small_side(plan.withColumnRenamed("source", "planned"))
    fraction = F.coalesce((F.col("key") <= F.col("last_key")).cast("long"), F.lit(0))
    out = docs.join(plan, F.col("source").eqNullSafe(F.col("planned"))).withColumn("copies", F.col("epochs") + fraction)
    return out.drop("planned", "epochs", "last_key")


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", size_in_words().alias("size"), order_key(quality_weight()).alias("key"))


def mix_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How many words of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and
    ``copies``. A null text has size 0, a null source is a source of its own.
    Documents are taken whole. Repeated rows get equal keys and are taken alike.
    Reruns give the same mix. Texts are read once; further columns are not.
    """
    sized = written(spark, sized_documents(docs), "sized")
    mixed = with_copies(sized, written(spark, plan_mix(spark, sized), "mix"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns."""
    sized = written(spark, sized_documents(docs), "sized")
    plan = written(spark, plan_mix(spark, sized), "mix")
    keyed = docs.select(F.struct("*").alias("row"), "source", order_key(quality_weight()).alias("key"))
    copies = with_copies(keyed, plan).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source."""
    return mix_sources(spark, read_documents(spark, folder))
