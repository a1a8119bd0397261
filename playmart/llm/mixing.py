"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. A source whose budget exceeds its size is read in whole
epochs first; what is left of the budget goes to a weighted sample. The sample follows Efraimidis
and Spirakis: a document draws an exponential key that is shorter the higher its quality weight,
and documents are taken in order of their keys until the budget is spent.

The order within a source is found in parts. Keys are cut into parts of some thousand documents;
part sums give each part its offset, and only within a part are documents sorted. So the
largest source is spread over as many tasks as it has parts. How the keys of a source are spread
follows from its quality weights, so parts are alike in size for good and for poor sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Marks that are common in damaged text and rare in prose.
MARKS = r"[%&$#*|!<>{}\[\]\\^~]"
#: Quality weights are counted in tenths to tell how keys are spread.
LEVELS = [k / 10 for k in range(1, 11)]


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, quality``: the words of each text and its quality weight, which
    falls from 1 towards 0.1 the more marks a text has for its words."""
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    marks = F.regexp_count(text, F.lit(MARKS)) / F.greatest(size, F.lit(1))
    return docs.select("doc_id", "source", size.alias("size"),
                       (0.1 + 0.9 / (1 + 4 * marks)).alias("quality"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Adds ``target`` to ``source, size``, a row per source.

    The sources, in code-point order with null last, take the weights in turn and divide
    ``share`` times all words by them. A target stops at ``most`` times its source's size, and the
    others take what is left over by their weights. With the sources sorted by the level at which
    they stop, running sums give the final level at once.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn(
        "stop", most * F.col("size") / F.col("weight"))
    order = Window.orderBy("stop", F.col("source").asc_nulls_last())
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def before(c: Column) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0.0))

    level = ((share * F.sum("size").over(everything) - before(most * F.col("size")))
             / (F.sum("weight").over(everything) - before(F.col("weight"))))
    levels = weighed.withColumn("level", level).withColumn("at", F.row_number().over(order))
    final = F.min(F.when(F.col("stop") > F.col("level"), F.struct("at", "level"))).over(everything)
    return levels.withColumn("final", final["level"]).select(
        "source", "size", F.when(F.col("final") < F.col("stop"), F.col("final") * F.col("weight"))
        .otherwise(most * F.col("size")).alias("target"))


def level_shares() -> Column:
    """The shares of a group's documents at each level of quality, for use in an aggregation."""
    level = F.greatest(F.lit(1), F.least(F.lit(len(LEVELS)), F.round(F.col("quality") * 10)))
    return F.array(*[F.avg(F.when(level == k + 1, 1.0).otherwise(0.0)) for k in range(len(LEVELS))])


def ordered_parts(docs: DataFrame, seed: int) -> DataFrame:
    """Adds ``key``, the document's exponential key, and ``part``, its part of the source's keys.

    Takes ``doc_id, quality`` and the source's ``parts`` and level ``shares``. A document of weight
    q has a key above x with probability exp(-qx), so the mean of that over the source's documents
    says which fraction of them comes before a key."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / 2.0 ** 53
    after = sum((F.col("shares")[k] * F.exp(-q * F.col("key")) for k, q in enumerate(LEVELS)), F.lit(0.0))
    return docs.withColumn("key", -F.log(chance) / F.col("quality")).withColumn(
        "part", F.least(F.floor((1 - after) * F.col("parts")), F.col("parts") - 1))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 1, part_rows: int = 10_000) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Takes ``doc_id, source, size, quality`` as ``sized`` gives them and returns a row for each:
    ``doc_id, size, source_size, target, taken``. The words taken from a source add up to its
    target, rounded; the last document of a sample may be taken in part. The result depends only
    on the rows and ``seed``. A null source is a source of its own. Documents without words take
    nothing. Repeated rows are separate documents that draw the same key and are taken one after
    the other. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select("doc_id", "source", "size", "quality").checkpoint()
    per_source = docs.groupBy("source").agg(F.sum("size").alias("size"),
                                            F.count(F.lit(1)).alias("docs"),
                                            level_shares().alias("shares"))
    targets = source_targets(per_source.select("source", "size"), weights, share, most)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    plan = (per_source.select(F.col("source").alias("name"), "docs", "shares").join(
        targets, F.col("name").eqNullSafe(F.col("source")))
        .select("name", "target", "shares", F.col("size").alias("source_size"),
                F.ceil(F.col("docs") / part_rows).alias("parts"))
        .withColumn("epochs", epochs.cast("long"))
        .withColumn("budget", (F.round("target") - F.col("epochs") * F.col("source_size"))
                    .cast("long"))).checkpoint()

    keyed = ordered_parts(docs.join(plan, F.col("source").eqNullSafe(F.col("name"))), seed)
    sums = keyed.groupBy("name", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("name").alias("of"), F.col("part").alias("of_part"),
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("budget") - F.col("offset") - F.coalesce(F.sum("size").over(within), F.lit(0))
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return (keyed.join(offsets, F.col("source").eqNullSafe(F.col("of"))
                       & (F.col("part") == F.col("of_part")))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with ``epochs``, how often each is to be read; 0.4 stands for the
    first 40% of its words. Documents that the mix leaves out are gone. Rows that repeat an id
    share their epochs, and a null id shares them with all null ids. A column ``epochs`` of the
    input is replaced."""
    plan = (mix_sources(sized(docs)).groupBy(F.col("doc_id").alias("_judged_doc_id"))
            .agg((F.sum("taken") / F.sum("size")).alias("epochs")).where("epochs > 0"))
    return docs.drop("epochs").join(plan, F.col("doc_id").eqNullSafe(F.col("_judged_doc_id"))).drop("_judged_doc_id")
