"""Mixing sources of documents to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by a hash of their id and laid end to end
as a stream of words, which is cut into blocks of nearly equal size. The mix is
a sequence of slots. Slot n goes to the source in whose part of the cumulative
weights the point frac(n * golden ratio) falls, so that every stretch of the
mix holds each source close to its weight. The k-th slot of a source takes its
k-th block and starts over after the last.

Null texts count as empty, a null source is a source of its own, and rows that
repeat a document are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from pitchlens.llm.ranks import sum_before
from pitchlens.session import materialised

GOLDEN = (5 ** 0.5 - 1) / 2

#: Most passes the mix makes over a source.
MOST_PASSES = 2

#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)

#: Words in a block. Smaller inputs and sources get smaller blocks, so that there are at least so many.
BLOCK_WORDS, LEAST_BLOCKS, LEAST_SOURCE_BLOCKS = 1 << 20, 1 << 14, 256

#: Parts into which each source's shuffled order is divided, so that no task orders a whole source.
ORDER_PARTS = 4096

#: Cells by which slots find their source.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """Numbers the sources by name (`source_no`, null last) and adds each one's `target`.

    The targets share `share` of all words by weight. None exceeds MOST_PASSES
    times its source; the excess goes to the others by weight. With the sources
    in order of size by weight, those up to some point stop at their limit,
    and all others get the same amount by weight.
    """
    numbered = totals.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    weighed = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
    limit = F.col("source_size") * MOST_PASSES
    every = W.partitionBy()
    filling = W.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    level = (share * F.sum("source_size").over(every) - full) / open_weight
    return (
        weighed.withColumn("level", level).withColumn("filled", F.row_number().over(filling))
        # The first source that its level does not fill sets the level of all after it.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct("filled", "level"))).over(every)["level"])
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double"))))
        .select("source_no", "source", "source_size", "target")
    )


def slots(sources: DataFrame) -> DataFrame:
    """The mix as slots: (slot, source_no, rank), rank counting the source's slots from 0.

    `sources` has source_no, target and block_words.
    """
    upto = F.sum("n").over(W.orderBy("source_no"))
    parts = materialised(
        sources.where("target > 0").select("source_no", (F.col("target") / F.col("block_words")).alias("n"))
        .select("source_no", (upto - F.col("n")).alias("from"), upto.alias("to")), "mix-weights")
    width = parts.agg(F.max("to")).first()[0] or 0.0
    cell = lambda x: F.floor(x * (CELLS / max(width, 1.0)))
    points = (
        parts.sparkSession.range(round(width))
        .select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0 * width).alias("point"))
        .withColumn("cell", cell(F.col("point")))
    )
    parts = parts.withColumn("cell", F.explode(F.sequence(cell(F.col("from")), cell(F.col("to")))))
    owner = points.join(parts, "cell").where((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
    return sum_before(owner.select("slot", "source_no"), "source_no", "slot", F.lit(1), "rank")


def block_passes(sources: DataFrame) -> DataFrame:
    """How often the mix takes each block: (source_no, block, passes, before).

    `before` is how many words the mix takes from the source's earlier blocks.
    """
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    taken = (
        slots(sources).join(sources, "source_no").where(F.col("rank") < MOST_PASSES * blocks)
        .groupBy("source_no", (F.col("rank") % blocks).alias("block")).agg(F.count("*").alias("passes"))
    )
    every = sources.select("source_no", "source_size", "block_words", F.explode(F.sequence(F.lit(0).cast("long"), blocks)).alias("block"))
    passes = F.coalesce("passes", F.lit(0))
    size = F.least("block_words", F.col("source_size") - F.col("block") * F.col("block_words"))
    blocks = materialised(every.join(taken, ["source_no", "block"], "left").select("source_no", "block", passes.alias("passes"), size.alias("size")), "mix-passes")
    return sum_before(blocks, "source_no", "block", F.col("passes") * F.col("size"), "before").select("source_no", "block", "passes", "before")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and copies.

    `taken` is how many of its words the mix takes, repeats counted, when
    blocks are cut at exact words; `copies` is how often the mix takes it when
    each block takes the whole documents that begin in it.
    """
    own = materialised(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    words = own.agg(F.sum("size")).first()[0] or 0
    largest = min(BLOCK_WORDS, max(1, words // LEAST_BLOCKS))
    block_words = F.greatest(F.lit(1), F.least(F.lit(largest), F.ceil(F.col("source_size") / LEAST_SOURCE_BLOCKS)))
    targets = source_targets(own.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    sources = materialised(targets.withColumn("block_words", block_words.cast("long")), "sources")

    order = F.xxhash64("doc_id", F.lit(seed))
    part = F.pmod(F.col("order"), F.lit(ORDER_PARTS))
    named = sources.withColumnRenamed("source", "_source")
    placed = own.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("order", order).withColumn("part", part)
    sizes = placed.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    offsets = sizes.select("source_no", "part", (F.sum("part_size").over(W.partitionBy("source_no").orderBy("part")) - F.col("part_size")).alias("offset"))
    upto = F.sum("size").over(W.partitionBy("source_no", "part").orderBy("order", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0))
    placed = placed.join(offsets, ["source_no", "part"]).withColumn("end", F.col("offset") + upto).withColumn("start", F.col("end") - F.col("size"))

    passes = materialised(block_passes(sources), "mix-blocks")
    for edge in ("start", "end"):
        at = passes.select("source_no", F.col("block").alias(f"{edge}_block"), F.col("passes").alias(f"{edge}_passes"), F.col("before").alias(f"{edge}_before"))
        placed = placed.withColumn(f"{edge}_block", F.floor(F.col(edge) / F.col("block_words"))).join(at, ["source_no", f"{edge}_block"])
    words_to = lambda edge: F.col(f"{edge}_before") + (F.col(edge) - F.col(f"{edge}_block") * F.col("block_words")) * F.col(f"{edge}_passes")
    return placed.select("doc_id", "size", "source_size", "target", (words_to("end") - words_to("start")).cast("long").alias("taken"),
                         F.col("start_passes").cast("int").alias("copies"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with all columns."""
    copies = mix(docs, weights, share).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    own = docs.join(copies.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return own.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
