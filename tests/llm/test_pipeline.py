"""The corpus pipeline over small made-up documents with copies, nulls and extra columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterwise.llm import simhash

COLUMNS = "doc_id long, text string, lang string, source string, shard string, size string, fp string"


def _prose(seed: int, words: int = 80) -> str:
    choose = random.Random(seed)
    common = "the of and in is that to it for was on are with as be at by this from".split()
    return " ".join(choose.choice(common) if choose.random() < 0.5 else f"w{choose.randrange(10**6)}x" for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    phrase = " ".join(_prose(3).split()[20:35])
    spark.createDataFrame([(1, phrase), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _run(spark, docs, folder):
    ids = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        ids.append(sorted((r[0] for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i)))
    return docs, ids


def test_each_stage_takes_out_what_it_should(spark, folder):
    rows = [(i, _prose(i), "en", "a", "x", "y", "z") for i in range(12)]
    rows += [(20, _prose(1), "en", None, "x", None, None), rows[2], (21, None, None, None, None, None, None), (None, _prose(50), "en", "a", None, None, None)]
    docs, ids = _run(spark, spark.createDataFrame(rows, COLUMNS), folder)
    quality, single, clean, mixed, placed = ids
    assert 21 not in quality and len(quality) == 15
    assert single == [*range(12), None]
    assert clean == [i for i in single if i != 3]
    assert set(mixed) <= set(clean) and placed == mixed
    assert docs.columns == ["doc_id", "text", "lang", "source", "size", "fp", "shard", "slot"]
    assert docs.where(F.col("shard").between(0, 39)).count() == len(placed)


def test_near_duplicates_are_told_apart_without_ids(spark, folder):
    text = _prose(60, 400)
    distance = lambda other: ((simhash.fingerprint_of(text) ^ simhash.fingerprint_of(other)) % 2**64).bit_count()
    near = next(t for i in range(400) if 1 <= distance(t := " ".join(w for n, w in enumerate(text.split()) if n != i)) <= 3)
    rows = [(5, _prose(61)), (5, _prose(62)), (None, text), (None, near)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(r["text"] for r in kept if r["doc_id"] == 5) == sorted([_prose(61), _prose(62)])
    assert len(kept) == 3


def test_an_empty_table_goes_through(spark, folder):
    docs, ids = _run(spark, spark.createDataFrame([], COLUMNS), folder)
    assert ids == [[]] * 5 and docs.count() == 0


def test_columns_of_any_name_pass_unchanged(spark, folder):
    names = ["_id", "_text", "doc", "row_id", "row_text", "copies", "nth", "n_words", "root", "_part"]
    rows = [(i, _prose(i), "en", "a", *(f"{n}{i}" for n in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert all(r[n] == f"{n}{r['doc_id']}" for r in docs.collect() for n in names)
    assert docs.count() > 0
