"""Mixing document sources to target weights by Pareto order sampling.

A mix gives each source a share of the words. Where a source has fewer words
than its share, documents are repeated, up to a limit. A source that should
appear 2.3 times gives every document two whole copies for certain, and draws a
sample of its documents for the words that are still needed. Inclusion
probabilities differ between documents: by default a document of four times the
length is half as likely, so that a few very long texts do not fill the sample.
Within a source they add up to the words needed. The sample is drawn by Pareto
order sampling: each document gets a uniform random number u and the rank

    (u / (1 - u)) / (p / (1 - p))

where p is its inclusion probability, and a source takes the documents with the
lowest ranks as long as they fit. Where the next one is too long, the gap is
filled with shorter ones in the order of their ranks. The last document may exceed
the words needed if that comes nearer to them. The random number is a hash of the
document's key, so that reruns agree and no state is kept.

Only aggregates per source leave the scan: ranks are counted in bins, rows are
ordered only inside the bin where the sample ends, and a gap is filled from a
handful of documents of each size.

Defined cases: null text has size 0, and documents without words get whole copies
only; a null source is a source of its own and the last one in order; repeated
rows share their random number and are taken or left together; very long texts
count by their size alone; a source without words has target 0 and is never
taken; an empty table gives an empty one. Columns that begin with ``mix_`` are
reserved; all others pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.session import broadcast_if_small, cut_lineage

MAX_COPIES = 3
WEIGHT_CYCLE = 3
RANK_BINS = 4096
# A gap is filled with documents of at most this part of its size first, so that little is left,
SMALL_PART = 1 / 8
# and then with a few documents of each power of two in size.
FILLERS = 16
SEED = 20240229


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weigh sources 1, 2, 3, 1, ... in the order of their names, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % WEIGHT_CYCLE + 1).cast("double"))


def share_out(parts: DataFrame, within: list[str]) -> DataFrame:
    """Add ``mix_share``: the part of ``mix_total`` that each row gets, by ``mix_weight``, up to its ``mix_room``.

    What a full row leaves is shared again by weight among the others. Rows fill
    up in the order of room over weight, so one running sum finds the final level:
    a row is full if the total left per unit of weight exceeds what it can take.
    """
    every = Window.partitionBy(*within)
    by_room = every.orderBy(F.try_divide("mix_room", "mix_weight"), "mix_room")
    full = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("mix_total") - F.coalesce(F.sum("mix_room").over(full), F.lit(0.0))
    level = F.when(F.col("mix_level") * F.col("mix_weight") < F.col("mix_room"), F.struct(F.try_divide("mix_room", "mix_weight"), "mix_level"))
    return (
        parts.withColumn("mix_level", F.try_divide(left, F.sum("mix_weight").over(onward)))
        # The level at the first row that is not full holds for all after it.
        .withColumn("mix_level", F.min(level).over(every)["mix_level"])
        .withColumn("mix_share", F.least("mix_room", F.coalesce(F.col("mix_level") * F.col("mix_weight"), F.col("mix_room"))))
        .drop("mix_level", "mix_room", "mix_weight", "mix_total")
    )


def source_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Turn ``(source, source_size, weight)`` into a ``target`` of words for each source.

    Shares are proportional to the weights and add up to all words. A source
    stops at ``max_copies`` times its size, and the others share what it leaves.
    """
    parts = (
        sources.withColumn("mix_room", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("mix_weight", F.col("weight"))
        .withColumn("mix_total", F.sum("source_size").over(Window.partitionBy()))
    )
    return share_out(parts, []).withColumnRenamed("mix_share", "target")


def _uniform(key: list[str]) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *key), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def _preference_class(columns: list[str]) -> Column:
    """The preference as the nearest power of two, so that a source has few different ones."""
    by_length = 1 / F.sqrt(F.greatest("size", F.lit(1)))
    preference = F.coalesce(F.col("preference"), F.lit(1.0)) if "preference" in columns else by_length
    return F.round(F.log2(F.greatest(F.least(preference, F.lit(2.0**32)), F.lit(2.0**-32)))).cast("int")


def inclusion_probabilities(classed: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source and preference class, the whole copies and the probability of one more.

    ``mix_needed`` is what a source still has to draw, after the whole copies and
    the classes whose documents are all taken once more.
    """
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    classes = classed.groupBy("source", "mix_class").agg(F.sum("size").cast("double").alias("mix_words"))
    parts = (
        classes.withColumnRenamed("source", "mix_source")
        .join(broadcast_if_small(sources), F.col("mix_source").eqNullSafe(F.col("source")))
        .withColumn("mix_whole", whole)
        .withColumn("mix_total", F.greatest(F.col("target") - F.col("mix_whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("mix_needed", F.col("mix_total"))
        .withColumn("mix_room", F.col("mix_words"))
        .withColumn("mix_weight", F.col("mix_words") * F.pow(F.lit(2.0), "mix_class"))
    )
    certain = F.sum(F.when(F.col("mix_p") >= 1, F.col("mix_words")).otherwise(0.0)).over(Window.partitionBy("mix_source"))
    return (
        share_out(parts, ["mix_source"])
        .withColumn("mix_p", F.coalesce(F.try_divide("mix_share", "mix_words"), F.lit(0.0)))
        .withColumn("mix_needed", F.col("mix_needed") - certain)
        .select("mix_source", F.col("mix_class").alias("mix_of_class"), "source_size", "target", "mix_whole", "mix_p", "mix_needed")
    )


def plan_mix(sized: DataFrame, key: list[str], weights=cyclic_weights, max_copies: int = MAX_COPIES) -> DataFrame:
    """The copies every row of ``sized`` (key columns, ``source``, ``size``) gets in the mix.

    An optional column ``preference`` says how likely a document is drawn against
    others of its source (null: 1), to the nearest power of two; without it, long
    documents are drawn less often. Adds ``source_size``, ``target`` and ``copies``.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = cut_lineage(source_targets(weights(totals), max_copies))
    classed = sized.withColumn("mix_class", _preference_class(sized.columns))
    classes = cut_lineage(inclusion_probabilities(classed, sources))

    p, u = F.col("mix_p"), F.col("mix_u")
    same_class = F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_class") == F.col("mix_of_class"))
    drawn = (p > 0) & (p < 1) & (F.col("size") > 0)
    ranked = (
        classed.join(broadcast_if_small(classes), same_class)
        .withColumn("mix_u", _uniform(key))
        .withColumn("mix_rank", F.when(drawn, (u / (1 - u)) / (p / (1 - p))))
        # Ranks run from 0 to infinity; r / (1 + r) spreads them over the bins in order.
        .withColumn("mix_bin", F.floor(F.col("mix_rank") / (1 + F.col("mix_rank")) * RANK_BINS))
        .drop("mix_source")
    )
    drawn = ranked.where(F.col("mix_rank").isNotNull()).select("source", "size", "mix_rank", "mix_bin", "mix_needed")
    samples = cut_lineage(_samples(drawn))
    in_sample = _taken_in_order() | F.array_contains("mix_fillers", F.col("mix_rank"))
    extra = F.when((p >= 1) & (F.col("size") > 0), 1).when(in_sample, 1).otherwise(0)
    return (
        ranked.join(broadcast_if_small(samples), F.col("source").eqNullSafe(F.col("mix_source")), "left")
        .withColumn("copies", (F.col("mix_whole") + extra).cast("int"))
        .select(*sized.columns, "source_size", "target", "copies")
    )


def _taken_in_order() -> Column:
    """Whether a document lies before the end of its source's sample, or of the small ones that follow."""
    small = (F.col("size") <= F.col("mix_small")) & (F.col("mix_rank") <= F.col("mix_last_small"))
    return (F.col("mix_rank") <= F.col("mix_last")) | F.coalesce(small, F.lit(False))


def _samples(drawn: DataFrame) -> DataFrame:
    """For each source, the ranks that its sample takes in."""

    def with_ends(ends: DataFrame) -> DataFrame:
        return drawn.join(broadcast_if_small(ends), F.col("source").eqNullSafe(F.col("mix_source")))

    first = cut_lineage(_last_ranks(drawn).withColumn("mix_small", F.col("mix_gap") * SMALL_PART))
    small = with_ends(first).where("mix_rank > mix_last AND size <= mix_small")
    second = _last_ranks(small.select("source", "size", "mix_rank", "mix_bin", F.col("mix_gap").alias("mix_needed")))
    second = second.select(F.col("mix_source").alias("source"), F.col("mix_last").alias("mix_last_small"), F.col("mix_gap").alias("mix_rest"))
    ends = cut_lineage(
        first.join(second, F.col("mix_source").eqNullSafe(F.col("source")), "left")
        .withColumn("mix_gap", F.coalesce("mix_rest", "mix_gap"))
        .drop("source", "mix_rest")
    )
    return _fill_gaps(with_ends(ends).where(~_taken_in_order()), ends)


def _last_ranks(drawn: DataFrame) -> DataFrame:
    """For each source, the rank up to which all documents fit, and the words still missing there.

    Bins before the one where the words needed are reached are summed; only
    that bin is ordered.
    """
    bins = drawn.groupBy("source", "mix_bin").agg(F.sum("size").alias("mix_words"), F.first("mix_needed").alias("mix_needed"))
    upto = Window.partitionBy("source").orderBy("mix_bin")
    last_bin = cut_lineage(
        bins.withColumn("mix_before", F.sum("mix_words").over(upto) - F.col("mix_words"))
        .where(F.col("mix_before") <= F.col("mix_needed"))
        .groupBy("source")
        .agg(F.max(F.struct("mix_bin", "mix_before", "mix_needed")).alias("end"))
        .select(F.col("source").alias("mix_source"), F.col("end.mix_bin").alias("mix_end"), "end.mix_before", F.col("end.mix_needed").alias("mix_goal"))
    )
    at_end = F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_bin") == F.col("mix_end"))
    by_rank = Window.partitionBy("source").orderBy("mix_rank")
    fitting = (
        drawn.join(broadcast_if_small(last_bin), at_end)
        .withColumn("mix_reached", F.col("mix_before") + F.sum("size").over(by_rank))
        .where(F.col("mix_reached") <= F.col("mix_goal"))
        .select("mix_source", F.col("mix_rank").alias("mix_last"), (F.col("mix_goal") - F.col("mix_reached")).alias("mix_gap"))
    )
    # Where not even the first document of the bin fits, the sample ends before it.
    start = F.col("mix_end") / (RANK_BINS - F.col("mix_end"))
    before = last_bin.select("mix_source", start.alias("mix_last"), (F.col("mix_goal") - F.col("mix_before")).alias("mix_gap"))
    last = F.min(F.struct("mix_gap", "mix_last")).alias("end")
    return fitting.union(before).groupBy("mix_source").agg(last).select("mix_source", "end.*")


def _fill_gaps(later: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``mix_fillers``: the ranks of single documents that fill what is left of each gap, the longest first."""
    # Repeated rows share a rank, so they fill the gap together.
    units = later.groupBy("mix_source", "mix_rank", "mix_gap").agg(F.sum("size").alias("mix_size")).where("mix_size < 2 * mix_gap")
    by_size = Window.partitionBy("mix_source", F.floor(F.log2("mix_size"))).orderBy("mix_rank")
    few = units.withColumn("mix_nth", F.row_number().over(by_size)).where(F.col("mix_nth") <= FILLERS)

    def take(sample: Column, unit: Column) -> Column:
        taken = F.struct((sample["gap"] - unit["mix_size"]).alias("gap"), F.array_append(sample["ranks"], unit["mix_rank"]).alias("ranks"), sample["spare"].alias("spare"))
        return F.when(unit["mix_size"] <= sample["gap"], taken).otherwise(F.struct(sample["gap"].alias("gap"), sample["ranks"].alias("ranks"), unit.alias("spare")))

    def finish(sample: Column) -> Column:
        # The spare document is the shortest that did not fit.
        nearer = sample["spare"]["mix_size"] < 2 * sample["gap"]
        return F.when(nearer, F.array_append(sample["ranks"], sample["spare"]["mix_rank"])).otherwise(sample["ranks"])

    longest_first = F.sort_array(F.collect_list(F.struct("mix_size", "mix_rank")), asc=False).alias("units")
    none = F.lit(None).cast("struct<mix_size: bigint, mix_rank: double>")
    nothing = F.struct(F.col("mix_gap").alias("gap"), F.array().cast("array<double>").alias("ranks"), none.alias("spare"))
    fillers = (
        few.groupBy("mix_source", "mix_gap").agg(longest_first)
        .select(F.col("mix_source").alias("source"), F.aggregate("units", nothing, take, finish).alias("mix_fillers"))
    )
    filled = ends.join(fillers, F.col("mix_source").eqNullSafe(F.col("source")), "left")
    empty = F.array().cast("array<double>")
    return filled.select("mix_source", "mix_last", "mix_small", "mix_last_small", F.coalesce("mix_fillers", empty).alias("mix_fillers"))
