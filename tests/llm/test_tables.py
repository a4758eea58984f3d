"""Mixing and sharding, by the properties that they promise."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterwise.llm import mixing, sharding
from meterwise.session import cut_lineage


def test_mix_reaches_its_targets(spark):
    rows = [(i, ["a", "b", "c", None][i % 4 if i % 10 else 0], 20 + i * 7 % 50) for i in range(4000)]
    sized = cut_lineage(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    mixed = mixing.plan_mix(sized, ["doc_id"])
    by_source = mixed.groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")
    ).collect()
    assert mixed.count() == 4000 and mixed.exceptAll(mixing.plan_mix(sized, ["doc_id"])).count() == 0
    assert abs(sum(r["target"] for r in by_source) - sum(r["size"] for r in by_source)) < 1
    assert all(abs(r["taken"] - r["target"]) <= 70 and r["most"] <= 3 for r in by_source)


def test_long_documents_are_drawn_less_often_and_gaps_are_filled(spark):
    rows = [(i, "ab"[i % 2], 20_000 if i % 100 < 2 else 800 + i * 7 % 900 if i % 4 < 2 else 1 + i % 50) for i in range(4000)]
    mixed = mixing.plan_mix(cut_lineage(spark.createDataFrame(rows, "doc_id long, source string, size long")), ["doc_id"]).collect()
    for source in "ab":
        taken = sum(r["copies"] * r["size"] for r in mixed if r["source"] == source)
        target = next(r["target"] for r in mixed if r["source"] == source)
        # All documents of less than 800 words are taken; with one more or less the sum would be farther off.
        assert abs(target - taken) <= 850
    share = lambda fits: sum(r["copies"] for r in mixed if r["source"] == "a" and fits(r["size"])) / sum(r["source"] == "a" and fits(r["size"]) for r in mixed)
    assert share(lambda size: size < 60) == 1 > share(lambda size: 800 <= size < 2000) > 1.5 * share(lambda size: size == 20_000) > 0


def test_the_sample_takes_the_lowest_ranks_that_fit(spark):
    rows = [(i, "a" if i % 3 else "b", 64) for i in range(300)]
    sized = cut_lineage(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    mixed = mixing.plan_mix(sized, ["doc_id"]).withColumn("u", mixing._uniform(["doc_id"])).where("source = 'a'").collect()
    # All sizes are equal, so source a takes a third of all words: the documents with the least random numbers.
    in_order = [r["copies"] for r in sorted(mixed, key=lambda r: r["u"])]
    assert in_order == [1] * 100 + [0] * 100


def test_targets_stop_at_three_times_the_size(spark):
    sources = spark.createDataFrame([("a", 1000, 1.0), ("b", 10, 2.0), ("c", 100, 3.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert targets == {"a": 780.0, "b": 30.0, "c": 300.0, "d": 0.0}


def test_preferred_documents_are_drawn_more_often(spark):
    rows = [(i, "ab"[i % 2], 10, 9.0 if i % 4 < 2 else 1.0) for i in range(4000)]
    sized = cut_lineage(spark.createDataFrame(rows, "doc_id long, source string, size long, preference double"))
    drawn = {r["preference"]: r["n"] for r in mixing.plan_mix(sized, ["doc_id"]).where("source = 'a'").groupBy("preference").agg(F.sum("copies").alias("n")).collect()}
    assert drawn[9.0] > 1.2 * drawn[1.0]


def test_empty_and_odd_rows_can_be_mixed(spark):
    odd = spark.createDataFrame([(None, None, 0), (1, "a", 5), (1, "a", 5)], "doc_id long, source string, size long")
    assert mixing.plan_mix(odd, ["doc_id"]).count() == 3
    assert mixing.plan_mix(odd.limit(0), ["doc_id"]).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20000).withColumnRenamed("id", "key")
    old, new = (sharding.descend(F.col("key"), sharding.even_tree(n)) for n in (40, 41))
    moved = keys.select(old.alias("old"), new.alias("new")).where("old <> new")
    assert moved.where("new <> 40").count() == 0 and 300 < moved.count() < 700


def test_weights_set_the_shares_and_slots_have_no_gaps(spark):
    tree = [sharding.Shard(0, 0, 0, 1.0), sharding.Shard(0, 1, 1, 3.0), sharding.Shard(1, 2, 2, 0.0)]
    rows = spark.range(8000).union(spark.range(10)).withColumn("shard", sharding.descend(F.col("id"), tree))
    numbered = sharding.number_rows(rows, "shard", ["id"])
    found = {r["shard"]: r for r in numbered.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("top"), F.min("slot").alias("low")).collect()}
    assert set(found) == {0, 1} and all(r["n"] == r["d"] == r["top"] + 1 and r["low"] == 0 for r in found.values())
    assert 0.7 < found[1]["n"] / 8010 < 0.8


def test_only_changed_subtrees_gain_or_lose_rows(spark):
    tree = [sharding.Shard(n // 4, n // 2, n) for n in range(12)]
    heavier = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 5 else 1.0) for s in tree]
    keys = spark.range(30_000)
    placed = keys.select(*(sharding.descend(F.col("id"), t).alias(name) for name, t in (("old", tree), ("new", heavier))))
    moved = placed.where("old <> new").groupBy((F.floor(F.col("old") / 4)).alias("a"), F.floor(F.col("new") / 4).alias("b")).count().collect()
    # Shard 5 stands in region 1: rows come into that region, and none moves between the others.
    assert {(r["a"], r["b"]) for r in moved} == {(0, 1), (2, 1), (1, 1)}
    # Within the region, other racks only lose rows.
    assert placed.where("old IN (4, 5) AND new IN (6, 7)").count() == 0
    # The rack decides before its shards do: another grouping places rows elsewhere.
    regrouped = [sharding.Shard(n % 3, n % 6, n) for n in range(12)]
    assert keys.where(sharding.descend(F.col("id"), tree) != sharding.descend(F.col("id"), regrouped)).count() > 10_000
