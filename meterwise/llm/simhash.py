"""Near-duplicate texts by 64-bit SimHash, linked with a pigeonring filter.

Two fingerprints that differ in at most three bits are linked; a document's
component is the smallest ``doc_id`` that can be reached over links.

Fingerprints are cut into eight segments of 8 bits that stand in a ring. If all
eight together differ in at most three bits, some segment begins a chain whose
first n segments differ in at most n * 3 / 8 bits, rounded down, for every n: the
first two in none, the first five in at most one, and so on. Candidates
therefore share the first two segments of a chain and two of the next three,
which is a key of 32 bits, and are tested along the chain before the full
distance is taken.

Only distinct fingerprints are compared, so any number of exact copies costs one
row. What remains grows with the links between different fingerprints.

Defined cases: a text with fewer words than a shingle is one shingle; a text
without words, or null, has fingerprint zero and is linked like any other. Rows
with a null ``doc_id`` are linked too, but never name a component unless it has
no other row. Repeated rows are returned as often as they are given.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 8
SEGMENT_BITS = 8
# At most one of the third to fifth segments of a chain differs; each may be the one.
LOOSE = 3
HASH_SEED = 42


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is set if more than half of the shingle hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _segment(fp: Column, i: int) -> Column:
    return F.shiftrightunsigned(fp, SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND(0xFF)


def _chain_keys(fp: Column) -> Column:
    """One key for each start in the ring and each segment of the chain that may differ."""
    keys = []
    for i in range(SEGMENTS):
        for skipped in range(LOOSE):
            equal = [i, i + 1, *(i + 2 + n for n in range(LOOSE) if n != skipped)]
            key = F.lit(LOOSE * i + skipped).cast("long")
            for segment in equal:
                key = F.shiftleft(key, SEGMENT_BITS).bitwiseOR(_segment(fp, segment))
            keys.append(key)
    return F.array(*keys)


def _chain_holds(start: Column, differing: Column, max_bits: int) -> Column:
    """Whether the chain from segment ``start`` keeps within its share at every length."""
    holds = F.lit(False)
    for i in range(SEGMENTS):
        within, spent = F.lit(True), F.lit(0)
        for length in range(1, SEGMENTS + 1):
            spent = spent + F.bit_count(_segment(differing, i + length - 1))
            within = within & (spent <= length * max_bits // SEGMENTS)
        holds = holds | ((start == i) & within)
    return holds


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints, ``a < b``, at most ``max_bits`` apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the chain keys find distances up to {MAX_BITS} bits, not {max_bits}")
    keyed = fingerprints.select("fp", F.explode(_chain_keys(F.col("fp"))).alias("key"))
    a, b = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    return (
        a.join(b, "key")
        .where(F.col("a") < F.col("b"))
        .where(_chain_holds(F.floor(F.shiftright("key", 4 * SEGMENT_BITS) / LOOSE), differing, max_bits))
        .where(F.bit_count(differing) <= max_bits)
        .select("a", "b")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an edge list ``(a, b)``; the root is the smallest node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the smallest node it knows. The number
    of rounds grows with the logarithm of the longest path.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(least.select("a", "m"))
        edges = cut_lineage(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def group_near_duplicates(fingerprinted: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` and ``root`` to rows that carry a fingerprint in ``fp``.

    ``root`` is the smallest fingerprint of the component. It tells components
    apart even if ids are null or repeat.

    The input is read more than once, so cut its lineage first.
    """
    distinct = cut_lineage(fingerprinted.groupBy("fp").agg(F.min(id_col).alias("least_id")))
    linked = components(links(distinct, max_bits))
    rooted = distinct.join(linked, distinct.fp == linked.node, "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return fingerprinted.join(rooted.join(named, "root").select("fp", "root", "component_id"), "fp")


def hex_fingerprint(fp: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
