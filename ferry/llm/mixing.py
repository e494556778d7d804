"""Mixing sources to target weights, exactly and in a repeatable random order.

Every source has a budget of words. Its documents stand in the order of a seeded
hash, running word totals are computed slice by slice of that order, and the mix
takes documents up to the word where the budget ends. A budget above the source's
own size first takes whole epochs. Only the place of each source's cut is looked
up by a document, so texts are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.texts import documents_table, stored

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most epochs of any source.
SHARE = 1.5
MOST_EPOCHS = 2
SEED = 20_240
#: Documents in one slice of the hash order of all sources, about.
SLICE_ROWS = 50_000


def word_count(text: str = "text") -> Column:
    """Words separated by ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def order_key(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS
) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Targets follow the weights but stop at ``most`` times a source's size; what is
    over goes to the others by weight, until none is above. That is the level at
    which filling all sources in proportion to their weights uses up the total: of
    the levels found by capping the fullest 0, 1, 2... sources, the highest.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, map(float, weights)))
    level = (
        share * F.sum("source_size").over(everything)
        - F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(most))
        .withColumn("level", level)
        .select(
            "source", "source_size",
            F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))
    )


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where the mix ends in each source's hash order.

    ``sized`` has (source, key, size) rows. Returned are the targets with the whole
    ``epochs``, and the ``cut_key`` and ``cut_size`` of the document in which the
    last epoch ends, of which it takes ``cut_taken`` words.
    """
    bits = max(0, (sized.count() // SLICE_ROWS).bit_length())
    sized = sized.withColumn("slice", F.shiftright("key", 64 - bits) if bits else F.lit(0))
    budgets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.expr("bigint(floor(target)) div source_size")).otherwise(0)
    ).withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size"))

    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    rest = budgets.select(F.col("source").alias("of"), "rest")
    last = (
        slices.join(rest, F.col("source").eqNullSafe(F.col("of")))
        .where("before <= rest and rest < before + words")
        .select("of", F.col("slice").alias("at"), "before", "rest")
    )
    inside = (
        sized.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .groupBy("source", "before", "rest", "key", "size").agg(F.count("*").alias("copies"))
    )
    ahead = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(
        F.sum(F.col("size") * F.col("copies")).over(ahead), F.lit(0))
    cuts = inside.withColumn("left", left).where("left >= 0 and left < size * copies").select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"), F.col("size").alias("cut_size"),
        F.expr("left div copies").alias("cut_taken"))
    return budgets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")


def _whole_and_part() -> tuple[Column, Column]:
    """Copies taken whole, and words of a last copy taken in part."""
    place, cut = F.struct("key", "size"), F.struct("cut_key", "cut_size")
    ahead = F.coalesce(F.col("cut_key").isNotNull() & (place < cut), F.lit(False))
    part = F.when(F.col("cut_key").isNotNull() & (place == cut), F.col("cut_taken")).otherwise(0)
    return F.col("epochs") + ahead.cast("long"), part


def plan_mix(documents: DataFrame, seed: int = SEED, **rules) -> tuple[DataFrame, DataFrame]:
    """The sized documents (doc_id, source, key, size) and the cuts of their sources."""
    sized = stored(
        documents.select("doc_id", "source", order_key(seed).alias("key"), word_count().alias("size")), "sizes")
    cuts = stored(source_cuts(sized, source_targets(sized, **rules)), "cuts")
    return sized, cuts.withColumnRenamed("source", "of")


def taken_words(documents: DataFrame, seed: int = SEED, **rules) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document.

    ``taken`` counts the words that the mix takes, repeats included; they add up to
    each source's target. Null sources are a source of their own, null texts have no
    words, and repeated rows share what is taken at a cut. Other columns are ignored.
    """
    sized, cuts = plan_mix(documents, seed, **rules)
    whole, part = _whole_and_part()
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (whole * F.col("size") + part).alias("taken"), "source")


def mixed_documents(documents: DataFrame, seed: int = SEED, **rules) -> DataFrame:
    """The mix itself: one row for each copy taken, with the columns of ``documents``.

    The one document of a source in which its budget ends appears with just the
    words that still fit.
    """
    _, cuts = plan_mix(documents, seed, **rules)
    whole, part = _whole_and_part()
    row = F.struct(*documents.columns).alias("document")
    texts = (
        documents.select(
            row, F.col("source").alias("from"), order_key(seed).alias("key"), word_count().alias("size"))
        .join(cuts, F.col("from").eqNullSafe(F.col("of")))
        .select("document", whole.cast("int").alias("whole"), part.cast("int").alias("part"))
    )
    text = F.col("document.text")
    pieces = F.split(text, BLANKS, F.col("part") + 1 + text.rlike("^" + BLANKS).cast("int"))
    trimmed = F.left(text, F.length(text) - F.length(F.element_at(pieces, -1)))
    copies = F.concat(
        F.array_repeat(F.struct(text.alias("text")), F.col("whole")),
        F.when(F.col("part") > 0, F.array(F.struct(trimmed.alias("text")))).otherwise(F.array()))
    return texts.select("document", F.explode(copies).alias("copy")).select(
        *(F.col("copy.text") if name == "text" else F.col("document")[name].alias(name)
          for name in documents.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of the ``documents`` table the mix takes."""
    return taken_words(documents_table(spark, folder))
