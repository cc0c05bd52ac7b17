"""Mix the sources of a corpus to target weights by systematic sampling.

Within a source every document expects the same number of copies.  Documents
are laid side by side in order of size, each as long as its expected copies,
from a random offset on; a document is taken once for every whole number that
it crosses.  The order by size keeps each source's words close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.common import WORD, document_key, stored, whole_text
from delaycast.session import use_small_batches


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target.

    Sources by code point, null last, get the weights in turn.  Together they
    share ``share`` times all words by weight; none gets more than ``most``
    times its own words, and what it can't take goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, map(float, weights)))
    s = sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights))).withColumn("cap", most * F.col("source_size"))
    # in order of cap / weight, the sources that fill up come first
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0.0))
    s = s.withColumn("level", (share * F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight")))
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything)
    return s.select("source", "source_size", F.least(F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap"))).alias("target"))


#: Offsets that each source tries.
OFFSETS = 32


def crossings(at: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed by the at-th document, counted from 0, of a source."""
    whole = F.floor(rate)
    part = rate - whole
    return whole + F.floor(offset + (at + 1) * part) - F.floor(offset + at * part)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17, keep_text: bool = True) -> DataFrame:
    """The columns of ``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    One row per input row; ``copies`` says how often the mix takes it.  A null
    text has size 0, null is a source of its own, equal rows count each for
    itself, and the same table and seed give the same mix.  Columns with the
    names of the new ones are replaced.  Without ``keep_text`` the text is left out,
    which spares its shuffle.  Needs a checkpoint folder.
    """
    use_small_batches(docs.sparkSession)  # the order by size brings the longest texts together
    order = ["source", "size", "mix_key"]
    sized = docs.withColumns({"size": F.coalesce(F.regexp_count(whole_text(), F.lit(WORD)), F.lit(0)).cast("long"), "mix_key": document_key()})
    if not keep_text:
        sized = sized.drop("text")
    # ids of the sorted table hold the partition and the place in it: sources of any size are numbered in parallel
    placed = stored(sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("mix_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("mix_part", F.shiftright("mix_at", 33))
    pieces = placed.groupBy("source", "mix_part").agg(F.count("*").alias("n"), F.min("mix_at").alias("first"), F.sum("size").alias("words"))
    targets = source_targets(pieces.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
    p, t = pieces.alias("p"), targets.alias("t")
    pieces = p.join(t, F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("piece_source"), F.col("mix_part").alias("piece"), "start", "source_size", "target"
    )
    clash = [c for c in ("source_size", "target", "copies") if c in placed.columns]
    both = placed.drop(*clash).join(pieces, F.col("source").eqNullSafe(F.col("piece_source")) & (F.col("mix_part") == F.col("piece")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    at = F.col("start") + F.col("mix_at")
    offset = lambda k: (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30) + k / OFFSETS) % 1
    taken = both.groupBy("source", "target").agg(*[F.sum(crossings(at, rate, offset(k)) * F.col("size")).alias(f"taken{k}") for k in range(OFFSETS)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("miss"), F.lit(k).alias("k")) for k in range(OFFSETS)]))
    best = taken.select(F.col("source").alias("best_source"), nearest["k"].alias("best_offset"))
    both = both.join(best, F.col("source").eqNullSafe(F.col("best_source")))
    return both.withColumn("copies", crossings(at, rate, offset(F.col("best_offset")))).drop(
        "mix_key", "mix_at", "mix_part", "piece_source", "piece", "start", "best_source", "best_offset"
    )
