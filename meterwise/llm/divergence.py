"""How far the sources of each language differ in the words they use.

Word counts come from single-pass in-memory indexing. Each task reads its documents into a
block of postings: for every word of a language, how many documents of which source hold it
and how often. When the block is full, it is written as runs sorted by word, one for each
hash shard. One task for each shard merges its runs with a heap into the final counts.

A word's share in a source is smoothed and scaled to whole numbers,

    p = 1 + floor(10^9 (count + 2) / (N + 2 V))

for N words in the source and V different words in the language, and the difference of two
shares is floor((p - q)^2 / (p + q)). Two sources differ by the sum over all V words. Most words
are missing from most sources, so the sum starts as if every word were missing from both.
Each word that is not missing then corrects it, while the words stream by.

All arithmetic is exact. Memory: a block is bounded by ``BLOCK_POSTINGS``, a shard holds what
``SHARD_BYTES`` of text leave, and the sums take 8 bytes for each two sources of a language, which
are also rows of the result (5,000 sources: 200 MB).

Defined cases: a null text, language or source is an empty one; repeated rows count as often as
they are given; words in equally many places are put in the order of their UTF-8 bytes; a source
without frequent words has the shares of missing words, and a language without any has
differences of zero; one very long text may exceed the block's bound, by its different words; an empty
table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.session import broadcast_if_small, cut_lineage

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
BLOCK_POSTINGS = 400_000
SHARD_BYTES = 64 << 20
# Corrections are worked out for so many pairs of a word and a source at once.
CHUNK_CELLS = 1 << 20

# Letters and characters beyond ASCII make words; capitals become small.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
POSTING = np.dtype([("source", "<i4"), ("documents", "<i8"), ("count", "<i8")])
RUN = "shard int, lang string, terms array<binary>, postings array<binary>"


def index_blocks(sources: dict[str, list[str]], shards: int, block_postings: int):
    """A function for ``mapInArrow`` from ``lang, source, text`` to sorted runs of postings.

    Sources are known by their place in ``sources[lang]``.
    """
    number = {(lang, source): i for lang, names in sources.items() for i, source in enumerate(names)}

    def spill(counts: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        for lang in sorted({lang for lang, _ in counts}):
            block = [(s, counts[lang, s], documents[lang, s]) for known, s in counts if known == lang]
            terms = pa.concat_arrays([pa.array(list(held), pa.binary()) for _, held, _ in block])
            postings = np.empty(len(terms), POSTING)
            at = 0
            for source, held, in_documents in block:
                part = postings[at : at + len(held)]
                part["source"], part["count"] = source, np.fromiter(held.values(), np.int64, len(held))
                part["documents"] = np.fromiter((in_documents[t] for t in held), np.int64, len(held))
                at += len(held)
            order = pc.array_sort_indices(terms)
            terms, postings = terms.take(order), postings[order.to_numpy()]
            # Equal terms now stand together; their postings become one value.
            runs = terms.dictionary_encode()
            firsts = np.flatnonzero(np.diff(runs.indices.to_numpy(), prepend=-1))
            terms = runs.dictionary
            ends = np.append(firsts[1:], len(postings)) * POSTING.itemsize
            offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(terms), [None, offsets, pa.py_buffer(postings.tobytes())])
            shard = np.fromiter((crc32(t) % shards for t in terms.to_pylist()), np.int32, len(terms))
            for one in np.unique(shard):
                chosen = pa.array(np.flatnonzero(shard == one))
                held = [terms.take(chosen), packed.take(chosen)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(chosen)], pa.int32()), column) for column in held]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one], pa.int32()), pa.array([lang]), *lists], ["shard", "lang", "terms", "postings"]
                )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
                words = text.as_py().encode().translate(FOLD).split()
                if not words:
                    continue
                group = lang.as_py(), number[lang.as_py(), source.as_py()]
                held -= len(counts[group])
                counts[group].update(words)
                documents[group].update(set(words))
                held += len(counts[group])
                if held >= block_postings:
                    yield from spill(counts, documents)
                    counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from spill(counts, documents)

    return index


def merge_runs(min_documents: int):
    """A function for ``applyInArrow`` that merges the runs of a shard into ``lang, term, sources, counts``."""

    def merge_language(runs: list) -> list[pa.Array]:
        terms, firsts, packed, last, size = [], [], [], None, 0
        for term, postings in heapq.merge(*runs):
            if term != last:
                terms.append(term)
                firsts.append(size)
                last = term
            packed.append(postings)
            size += len(postings) // POSTING.itemsize
        postings = np.frombuffer(b"".join(packed), POSTING)
        frequent = np.add.reduceat(postings["documents"], firsts) >= min_documents
        term = np.repeat(np.arange(len(terms)), np.diff(firsts, append=size))
        chosen = frequent[term]
        term, postings = term[chosen], postings[chosen]
        # Several blocks may have counted a word for the same source.
        order = np.lexsort((postings["source"], term))
        term, postings = term[order], postings[order]
        new = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(postings["source"], prepend=-1) != 0))
        counts = np.add.reduceat(postings["count"], new) if len(new) else postings["count"]
        kept = np.flatnonzero(frequent)
        offsets = pa.array(np.append(np.searchsorted(term[new], kept), len(new)).astype(np.int32))
        return [
            pa.array([terms[i].decode() for i in kept], pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(postings["source"][new])),
            pa.ListArray.from_arrays(offsets, pa.array(counts)),
        ]

    def merge(runs: pa.Table) -> pa.Table:
        by_lang = defaultdict(list)
        for lang, terms, postings in zip(*(runs[c] for c in ("lang", "terms", "postings"))):
            by_lang[lang.as_py()].append(zip(terms.values.to_pylist(), postings.values.to_pylist()))
        tables = []
        for lang, sorted_runs in by_lang.items():
            terms, sources, counts = merge_language(sorted_runs)
            tables.append(pa.table([pa.array([lang] * len(terms), pa.string()), terms, sources, counts], ["lang", "term", "sources", "counts"]))
        return pa.concat_tables(tables)

    return merge


def term_counts(docs: DataFrame, groups: DataFrame, min_documents: int = MIN_DOCUMENTS,
                block_postings: int = BLOCK_POSTINGS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang, term, sources, counts`` of every word in at least ``min_documents`` documents of its language.

    ``docs`` has ``lang, source, text`` without nulls. ``groups`` has one row for each
    language: the names of its ``sources`` in order, and the ``bytes`` of its texts.
    """
    known = groups.select("lang", "sources", "bytes").collect()
    shards = max(sum(row["bytes"] for row in known) // shard_bytes, 1) + 7
    index = index_blocks({row["lang"]: row["sources"] for row in known}, shards, block_postings)
    runs = docs.select("lang", "source", "text").mapInArrow(index, RUN)
    return runs.groupBy("shard").applyInArrow(
        merge_runs(min_documents), "lang string, term string, sources array<int>, counts array<bigint>"
    )


def pair_corrections(missing: dict[str, list[int]]):
    """A function for ``mapInArrow`` from ``lang, sources, shares`` to what the words add to each pair's difference.

    ``missing[lang]`` has each source's share of a word that it lacks.
    """

    def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                base = np.array(missing[lang], np.int64)
                total = sums.setdefault(lang, np.zeros((len(base), len(base)), np.int64))
                rows = batch.filter(pc.equal(langs.indices, i))
                step = max(CHUNK_CELLS // len(base), 1)
                for at in range(0, rows.num_rows, step):
                    part = rows.slice(at, step)
                    sources, shares = part["sources"].flatten().to_numpy(), part["shares"].flatten().to_numpy()
                    word = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["sources"]).to_numpy())
                    table, present = np.tile(base, (part.num_rows, 1)), np.zeros((part.num_rows, len(base)), bool)
                    table[word, sources], present[word, sources] = shares, True
                    for source in np.unique(sources):
                        held = present[:, source]
                        change = difference(table[held, source, None], table[held]) - difference(base[source], base)
                        # A word that both sources have corrects their difference once.
                        change[:, : source + 1][present[held, : source + 1]] = 0
                        total[source] += change.sum(axis=0)
        for lang, total in sums.items():
            a, b = np.nonzero(total + total.T)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array((total + total.T)[a, b])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "correction"])

    return correct


def _share(count: str, total: str) -> str:
    """A word's share in billionths; decimals keep the product exact."""
    return f"1 + (CAST({SCALE} AS DECIMAL(10,0)) * ({count} + 2)) DIV greatest({total} + 2 * n_terms, 1)"


def source_levels(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """For each language its number of words ``n_terms``, and by source the sum of counts and the share of a missing word."""
    each = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one"))
    sums = each.groupBy("lang", F.col("one.sources").alias("place")).agg(F.sum("one.counts").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    places = groups.select("lang", F.posexplode("sources").alias("place", "source")).join(sums, ["lang", "place"], "left")
    in_order = F.array_sort(F.collect_list(F.struct("place", "source", F.coalesce("total", F.lit(0)).alias("total"))))
    levels = places.groupBy("lang").agg(in_order.alias("places")).join(sizes, "lang", "left").fillna(0, ["n_terms"])
    return levels.selectExpr(
        "lang", "n_terms", "places.source AS names", "places.total AS totals",
        f"transform(places.total, total -> {_share('0', 'total')}) AS missing",
    )


def compare_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                    block_postings: int = BLOCK_POSTINGS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang, source, part, item, value, rank``: the differences of each source, greatest first.

    Part ``pair`` has each other source of the language with the sum over all words. Part
    ``term`` has the ``top_terms`` words that the source uses more than its language does.
    """
    docs = docs.select(*(
        F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in [(lang_col, "lang"), (source_col, "source"), (text_col, "text")]
    ))
    sized = docs.groupBy("lang", "source").agg(F.sum(F.octet_length("text")).alias("bytes"))
    groups = cut_lineage(sized.groupBy("lang").agg(F.array_sort(F.collect_list("source")).alias("sources"), F.sum("bytes").alias("bytes")))
    terms = cut_lineage(term_counts(docs, groups, min_documents, block_postings, shard_bytes))
    levels = cut_lineage(source_levels(groups, terms))

    shares = terms.join(broadcast_if_small(levels), "lang").selectExpr(
        "lang", "term", "sources", "names",
        f"transform(counts, (count, i) -> {_share('count', 'totals[sources[i]]')}) AS shares",
        _share("aggregate(counts, 0L, (x, y) -> x + y)", "aggregate(totals, 0L, (x, y) -> x + y)") + " AS overall",
    )
    used = shares.select("lang", "term", "names", "overall", F.explode(F.arrays_zip("sources", "shares")).alias("one"))
    distinctive = used.where("one.shares > overall").selectExpr(
        "lang", "names[one.sources] AS source", "'term' AS part", "term AS item",
        "(one.shares - overall) * (one.shares - overall) DIV (one.shares + overall) AS value",
    )

    missing = {row["lang"]: row["missing"] for row in levels.select("lang", "missing").collect()}
    corrections = (
        shares.select("lang", "sources", "shares").mapInArrow(pair_corrections(missing), "lang string, a int, b int, correction bigint")
        .groupBy("lang", "a", "b").agg(F.sum("correction").alias("correction"))
    )
    pairs = (
        levels.select("*", F.posexplode("names").alias("a", "source")).select("*", F.posexplode("names").alias("b", "item")).where("a <> b")
        .join(corrections, ["lang", "a", "b"], "left")
        .selectExpr(
            "lang", "source", "'pair' AS part", "item",
            "n_terms * ((missing[a] - missing[b]) * (missing[a] - missing[b]) DIV (missing[a] + missing[b])) + coalesce(correction, 0) AS value",
        )
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = distinctive.withColumn("rank", place).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", place).unionByName(top)
