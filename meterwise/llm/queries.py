"""The operations applied to a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import (
    bloom_lm,
    divergence,
    html_blocks,
    identifiers,
    infilling,
    language_profile,
    mixing,
    notices,
    phrase_index,
    repeated_windows,
    sharding,
    simhash,
)
from meterwise.session import cut_lineage

SHARDS = 40
# Documents whose key falls into this fold are held out from the language model.
FOLDS, HELD_OUT_FOLD = 7, 2
# The notices whose exact occurrences are counted; others only add their labels.
COUNTED_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _utf8(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, folder, "pages")
    return pages.select("page_id", "url", html_blocks.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix that weighs its sources 1, 2 and 3 in turn."""
    docs = _read(spark, folder, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.plan_mix(sized, ["doc_id"])
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and its shard if there were one more."""
    docs = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(_utf8(F.col("text"))) + 16).cast("long").alias("size"),
        F.crc32(_utf8(F.col("text"))).alias("text_crc32"), F.lit("key").alias("law"),
    )
    placed = docs.withColumns({
        "shard": sharding.descend(F.col("doc_id"), sharding.even_tree(SHARDS)),
        "grown_shard": sharding.descend(F.col("doc_id"), sharding.even_tree(SHARDS + 1)),
    })
    return sharding.number_rows(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that stand in a phrase of a benchmark item."""
    index = phrase_index.build_index(_read(spark, folder, "documents"))
    found = phrase_index.search(index, _read(spark, folder, "benchmark"))
    exact = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item"])))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(exact).cast("long").alias("n_items"),
        F.sha2(F.array_join(exact, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size(F.array_distinct(F.transform("matches", lambda m: m["item"]))).cast("long").alias("n_near_items"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of six in seven documents."""
    fold = F.crc32(_utf8(F.col("doc_id").cast("string"))) % FOLDS
    docs = _read(spark, folder, "documents").select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), "text")
    model = bloom_lm.fit(docs.where(~F.col("held_out")))
    return bloom_lm.score(docs, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the windows that repeat in the corpus."""
    cut = repeated_windows.remove_repeats(_read(spark, folder, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether its profile fits its language."""
    docs = _read(spark, folder, "documents").select("doc_id", "lang", "text")
    return language_profile.judge(cut_lineage(language_profile.profile(docs))).drop("lang")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document, by its form and by its context."""
    found = identifiers.find_identifiers(_read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == identifiers.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in identifiers.KINDS),
        F.sha2(identifiers.span_text(F.col("base")), 256).alias("base_sha256"),
        identifiers.span_text(F.array_sort(F.concat("base", "learned"))).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    docs = _read(spark, folder, "documents")
    prints = cut_lineage(docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("fp")))
    grouped = simhash.group_near_duplicates(prints)
    return grouped.select("doc_id", simhash.hex_fingerprint(F.col("fp")).alias("fingerprint"), "component_id")


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with the text that it can be turned back into."""
    filled = infilling.infill(_read(spark, folder, "documents"))
    return filled.select(
        F.col("id").alias("doc_id"), "n", "form", F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document, exact ones and those with small errors."""
    found = notices.find_notices(_read(spark, folder, "documents"))
    exact = F.filter("matches", lambda m: (m["errors"] == 0) & m["phrase"].isin(COUNTED_NOTICES))
    places = F.transform(exact, lambda m: m["word"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), notices.labels(exact).alias("base_labels"), notices.labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return divergence.compare_sources(_read(spark, folder, "documents"))
