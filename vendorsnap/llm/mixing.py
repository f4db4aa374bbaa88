"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

A source's share may be several times its size.  It is then read in whole epochs first,
and only the rest of its budget is a selection: every document draws an exponential key
divided by its quality weight, and documents are taken in order of their keys until their
sizes add up to the rest.  Keys come from document ids, so a rerun takes the same ones.

Sizes are first added up over narrow ranges of keys, and only within a range row by row,
so a source may hold any share of the corpus.  The outcome is one last key for each
source, which is then compared where the documents lie; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorsnap.llm.words import SPACE_PATTERN
from vendorsnap.session import materialize
from vendorsnap.sources.tables import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source is read at most so many times.
MAX_EPOCHS = 3
SEED = 11
#: Documents in a range of keys, about.
RANGE_DOCS = 4096
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SPACE_PATTERN.replace("[", "[^"))), F.lit(0)).cast("long")


def text_quality(text: Column, size: Column) -> Column:
    """A weight from 0 to 1 that falls with the markup symbols for each word and with the share of repeated lines.

    It depends on nothing but the text, so a rerun gives exactly the same weight.
    """
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    new_lines = F.length(F.array_join(F.array_distinct(F.split(text, "\n")), "\n"))
    return (size + 1) / (size + 1 + 4 * symbols) * (new_lines + 1) / (F.length(text) + 1)


def sampling_key(doc_id: Column, weight: Column) -> Column:
    """An exponential variate, fixed by the id, over the weight; the smallest keys are taken."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(SEED)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add `target` to (source, source_size): the sum of all sizes shared by weight, at most `max_epochs` times each size.

    Sources take their weights in order of their names, null last.  Those that reach their limit are the first ones
    in order of limit over weight; each is tested against the share left by those before it.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    limit = F.col("source_size") * float(max_epochs)
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    share = left / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    level = ranked.withColumn("share", share).withColumn("full", F.col("limit") <= F.col("weight") * F.col("share"))
    # Every source that is not full gets the share that the first of them saw.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source", "share"))).over(all_rows)["share"]
    return level.select("source", "source_size", "docs", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * common).alias("target"))


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """For rows (source, size, key): a stored row per source with source_size, target, epochs and last_key."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(source_targets(sources, weights, max_epochs).withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    budgets = targets.where("rest > 0").select(F.col("source").alias("of_source"), "docs", "rest")
    ranges = F.floor((1 - F.exp(-F.col("key"))) * (1 + F.floor(F.col("docs") / RANGE_DOCS))).alias("range")
    dealt = sized.join(budgets, F.col("source").eqNullSafe(F.col("of_source"))).select("source", "size", "key", "rest", ranges)
    sums = dealt.groupBy("source", "range").agg(F.sum("size").alias("range_size"), F.max("key").alias("last_key"), F.max("rest").alias("budget"))
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    sums = materialize(sums.withColumn("before", before))
    ends = F.col("before") + F.col("range_size") > F.col("budget")
    # Ranges before the end of the budget are taken whole; only the one in which it ends needs its documents in order.
    last_range = sums.where((F.col("before") <= F.col("budget")) & ends).select(F.col("source").alias("in_source"), F.col("range").alias("in_range"), "before")
    edge = dealt.join(last_range, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range")))
    within = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    # A document is taken if that brings the sum nearer to the budget.
    taken = edge.withColumn("sum", F.col("before") + within).where("sum - size / 2 <= rest").select("source", F.col("key").alias("last_key"))
    last = taken.unionByName(sums.where(~ends).select("source", "last_key")).groupBy("source").agg(F.max("last_key").alias("last_key"))
    last = last.withColumnRenamed("source", "of_source")
    return materialize(targets.join(last, F.col("source").eqNullSafe(F.col("of_source")), "left").select("source", "source_size", "target", "epochs", "last_key"))


def copies_taken(rows: DataFrame, plan: DataFrame, source: str, key: Column) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes a row) to rows with a source column."""
    plan = plan.withColumnRenamed("source", "_source")
    copies = (F.col("epochs") + F.coalesce((key <= F.col("last_key")).cast("int"), F.lit(0))).cast("int")
    return rows.join(plan, rows[source].eqNullSafe(plan["_source"]), "left").withColumn("copies", copies).drop("_source", "epochs", "last_key")


def sized_documents(docs: DataFrame) -> DataFrame:
    """Ids, sources, sizes in words and sampling keys of documents, stored."""
    counted = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    return materialize(counted.select("doc_id", "source", "size", sampling_key(F.col("doc_id"), text_quality(F.col("text"), F.col("size"))).alias("key")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as it is taken.

    Null and empty texts have size 0 and cost nothing; a source with such texts only is left out.  Null is a source
    like others.  Rows that repeat an id share a key and are mostly taken together.
    """
    plan = plan_mix(sized_documents(docs))
    size = word_count(F.col("text"))
    rows = copies_taken(docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("source"), sampling_key(F.col("doc_id"), text_quality(F.col("text"), size)).alias("key")), plan, "source", F.col("key"))
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes."""
    sized = sized_documents(read_table(spark, root, "documents"))
    taken = copies_taken(sized, plan_mix(sized), "source", F.col("key"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
