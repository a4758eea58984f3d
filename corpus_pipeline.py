"""A corpus pipeline from raw documents to shards, one operation per stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the documents of the next. All stages but
the last return the columns of the documents they get.

Rows are known by their id and a hash of their text, so that repeated ids do not
mix up decisions. A document travels through a stage as one column, so that its own
columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm import language_profile, mixing, phrase_index, sharding, simhash
from meterwise.session import cut_lineage, fresh_dir

SHARDS = 40


KEY = ["row_id", "row_text"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as the column ``doc``, with null-free columns that tell documents apart."""
    return docs.select(
        F.struct(*docs.columns).alias("doc"), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("row_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("row_text"),
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far from their language's profile."""
    keyed = _keyed(docs)
    judged = language_profile.judge(cut_lineage(language_profile.profile(keyed.select(*KEY, "doc.lang", "doc.text"))))
    rejected = judged.where(~F.col("kept")).select(*KEY).distinct()
    return keyed.join(rejected, KEY, "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    keyed = _keyed(docs)
    prints = cut_lineage(keyed.select("doc.doc_id", *KEY, simhash.fingerprint(F.col("doc.text")).alias("fp")))
    grouped = simhash.group_near_duplicates(prints)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEY)).alias("first")
    kept = grouped.groupBy("root").agg(first).select(*(F.col(f"first.{c}").alias(c) for c in KEY))
    alike = Window.partitionBy(*KEY).orderBy(F.lit(0))
    single = keyed.join(kept, KEY, "left_semi").withColumn("nth", F.row_number().over(alike))
    return single.where("nth = 1").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a phrase of a benchmark item."""
    keyed = _keyed(docs)
    index = phrase_index.build_index(keyed.select(F.struct(*KEY).alias("row"), "doc.text"), "row")
    found = phrase_index.search(index, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select("id.*").distinct()
    return keyed.join(hit, KEY, "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    keyed = _keyed(docs)
    sized = cut_lineage(keyed.select(*KEY, "doc.source", mixing.word_count(F.col("doc.text")).alias("size")))
    copies = mixing.plan_mix(sized, KEY).where("copies > 0").groupBy(*KEY).agg(F.max("copies").alias("copies"))
    return keyed.join(copies, KEY).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there, in place of columns of those names."""
    keyed = _keyed(docs.drop("shard", "slot"))
    placed = keyed.withColumn("shard", sharding.descend(F.col("doc.doc_id"), sharding.even_tree(SHARDS)))
    return sharding.number_rows(placed, "shard", KEY).select("doc.*", "shard", "slot")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
