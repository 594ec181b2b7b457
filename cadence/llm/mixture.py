"""Mixing sources to target weights by Pareto order sampling.

Every document has an expected number of copies: those of a source meet its
target together, and long documents have more than short ones. The whole part is
certain. The fraction is the probability of one more copy: documents are ranked by
random odds over the odds of that probability and taken in that order while they
fit. One last document fills the gap, so a source's words meet its target closely
although documents are taken whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored
from cadence.llm.words import count_words

#: Slices of a source's ranking. Each is added up by itself, so no task sees a whole source.
SLICES = 4096


def _fill(rows: DataFrame, total: str, group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``amount``: what each row of a group gets when they share ``total`` by ``weight``.

    A row gets ``cap`` at most; what lies above is shared again by weight until
    none is above. That fills rows up in order of ``level``, cap over weight, which
    one running total settles.
    """
    every = Window.partitionBy(*group)
    below = Window.partitionBy(*group).orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A row is full if filling all to its level takes no more than there is to share.
    beyond = F.sum("weight").over(every) - F.sum("weight").over(below)
    full = (F.sum("cap").over(below) + F.col("level") * beyond) <= F.col(total)
    free_size = F.col(total) - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0))
    free_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return (rows.withColumn("full", full).withColumns({"free_size": free_size, "free_weight": free_weight})
            .withColumn("amount", F.when(F.col("full"), F.col("cap"))
                        .otherwise(F.least("cap", F.expr("try_divide(free_size * weight, free_weight)"))))
            .drop("full", "free_size", "free_weight"))


def target_sizes(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all sizes. A target ends at ``most`` times the source's size;
    the others share what lies above.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = (sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
               .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
               .withColumn("level", F.col("cap") / F.col("weight"))
               .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy())))
    return _fill(weighed, "total").select("source", "source_size", F.col("amount").alias("target"))


def expected_copies(classes: DataFrame, targets: DataFrame, most: float, length_power: float) -> DataFrame:
    """Certain copies and inclusion probability of the documents of each source and length class.

    ``classes`` has source, length_class and class_size. Expected copies grow with
    the class's length to the power ``length_power``, up to ``most``. ``rest`` is what
    the certain copies leave of the source's target. Documents without words take no
    room; they follow their source's average, or get one copy where it has no words.
    """
    preference = F.pow(F.lit(2.0), F.lit(float(length_power)) * F.col("length_class"))
    shared = _fill(_by_source(classes, targets).withColumn("weight", preference * F.col("class_size"))
                   .withColumn("cap", F.lit(float(most)) * F.col("class_size"))
                   .withColumn("level", F.lit(float(most)) / preference), "target", ("source",))
    copies = F.expr("coalesce(try_divide(amount, class_size), try_divide(target, source_size), 1.0D)")
    certain = F.sum(F.col("certain") * F.col("class_size")).over(Window.partitionBy("source"))
    return (shared.withColumn("expected", copies).withColumn("certain", F.floor("expected").cast("int"))
            .withColumn("inclusion", F.col("expected") - F.col("certain"))
            .withColumn("rest", F.greatest(F.col("target") - certain, F.lit(0.0)))
            .select("source", "length_class", "source_size", "target", "certain", "inclusion", "rest"))


def _ranked(documents: DataFrame, seed: int) -> DataFrame:
    """Size, length class and a uniform number per document; they depend on its id and text alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    return (documents.withColumns({"size": count_words(F.col("text")),
                                   "uniform": (bits + F.lit(0.5)) / F.lit(float(1 << 53))})
            .withColumn("length_class", F.floor(F.log2(F.col("size") + 1)).cast("int")))


def _by_source(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of ``found`` to rows of the same source, and length class if it has one; null is a source too."""
    named = found.withColumnRenamed("source", "_source").withColumnRenamed("length_class", "_class")
    same = F.col("source").eqNullSafe(F.col("_source"))
    if "_class" in named.columns:
        # Null-safe, as Spark would otherwise count all words once more to filter out null classes.
        same = same & F.col("length_class").eqNullSafe(F.col("_class"))
    return rows.join(named, same, how).drop("_source", "_class")


def draw_shares(sized: DataFrame, weights: tuple[float, ...], share: float, most: float, length_power: float) -> DataFrame:
    """One row per source and length class: certain copies, inclusion probability and which ranks are in the sample.

    ``sized`` has source, size, length_class and uniform.
    """
    classes = stored(sized.groupBy("source", "length_class").agg(F.sum("size").alias("class_size")), "mix-classes")
    targets = target_sizes(classes.groupBy("source").agg(F.sum("class_size").alias("source_size")), weights, share, most)
    shares = stored(expected_copies(classes, targets, most, length_power), "mix-copies")

    # Random odds over inclusion odds, brought from (0, infinity) to (0, 1) in the same order.
    rank = F.expr("uniform * (1 - inclusion) / (uniform * (1 - inclusion) + (1 - uniform) * inclusion)")
    ranked = (_by_source(sized, shares.where("inclusion > 0"))
              .withColumn("rank", rank).withColumn("slice", F.floor(F.col("rank") * SLICES)))
    up_to = Window.partitionBy("source").orderBy("slice")
    ends = (ranked.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("slice_size").over(up_to) - F.col("slice_size"))
            .where("before <= rest and before + slice_size > rest")
            .select("source", F.col("slice").alias("last_slice"), "before"))
    # Only the slice in which a source's sample ends is added up document by document.
    running = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (_by_source(ranked, ends).where("slice = last_slice")
            .withColumn("filled", F.col("before") + F.sum("size").over(running))
            .groupBy("source").agg(F.first("last_slice").alias("last_slice"),
                                   F.max(F.expr("if(filled <= rest, rank, null)")).alias("last_rank"),
                                   F.first("rest").alias("rest"), F.first("before").alias("before"),
                                   F.max(F.expr("if(filled <= rest, filled, null)")).alias("filled"))
            .select("source", "last_slice", "last_rank", (F.col("rest") - F.coalesce("filled", "before")).alias("gap")))
    last = stored(last, "mix-samples")
    # The document that fills the gap best, if any makes it smaller.
    filler = (_by_source(ranked, last)
              .where("(slice > last_slice or slice = last_slice and rank > coalesce(last_rank, -1))"
                     " and size > 0 and abs(gap - size) < gap")
              .groupBy("source").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "rank")).getField("rank").alias("filler")))
    return stored(_by_source(_by_source(shares, last.drop("gap"), "left"), filler, "left"), "mix-shares")


# A source without a last slice has room for all its documents.
COPIES = f"""certain + if(inclusion > 0 and (last_slice is null or floor(rank * {SLICES}) < last_slice
                                             or rank <= last_rank or rank = filler), 1, 0)"""


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                most: float = 2.0, length_power: float = 0.25, seed: int = 7) -> DataFrame:
    """``documents`` (doc_id, text, source) with size, source_size, target and copies.

    ``copies`` is how often the mix takes the document, ``most`` rounded up at
    most. With ``length_power`` 0 all documents of a source are as likely; above it,
    longer ones come more often. Reruns agree. Rows that are equal in id and text are
    taken alike. A null text has size 0. Columns of the input with one of the added
    names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    kept = documents.drop(*added)
    sized = stored(_ranked(kept, seed).select("source", "size", "length_class", "uniform"), "mix-sizes")
    shares = draw_shares(sized, weights, share, most, length_power)
    rank = F.expr("uniform * (1 - inclusion) / (uniform * (1 - inclusion) + (1 - uniform) * inclusion)")
    # The row travels as one column, so that its names cannot clash with those worked with here.
    rows = kept.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return (_by_source(_ranked(rows, seed), shares)
            .withColumn("rank", F.when(F.col("inclusion") > 0, rank)).withColumn("copies", F.expr(COPIES).cast("int"))
            .select(*(F.col(f"row.`{c}`").alias(c) for c in kept.columns), *added))
