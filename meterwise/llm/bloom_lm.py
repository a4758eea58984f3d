"""Language-model scores from a Bloom filter of quantised n-gram counts.

The model interpolates two estimates of a token given the one before it:

    P(w | h) = PAIR_SHARE * count(h, w) / count(h) + (1 - PAIR_SHARE) * (count(w) + 1) / (N + V + 1)

Counts of single tokens are exact. Counts of pairs are kept in a log-frequency
Bloom filter: a pair seen at least 1, 2, 4, 8, ... times is entered once for each of
these levels. Scoring probes level after level until one is missing, and takes
the last level found as the count. A false positive needs all bits of a level to be set by others, and
each further level needs another such accident.

The model is built in buckets by hash, each by one task. For scoring, buckets are
broadcast in parts of bounded size. A worker holds the tokens of a few megabytes
of text and one part at a time, so memory does not grow with the corpus. The work
of passing parts through workers grows with the number of parts.

Tokens are words between ASCII white space with A-Z folded, then one end token
for each text, which also stands before the first word.

Defined cases: null text is empty and holds the end token alone; repeated rows
count as often as they are given; a model of no texts gives every token the
probability one; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.textbytes import NOT_SPACE, SpanHasher, flat, mix, slices, sums, word_spans
from meterwise.session import cut_lineage

PAIR_SHARE = 0.4
BITS_PER_ENTRY = 12
PROBES = 6
# Text counted or scored at once, text whose counts share a bucket, and broadcast parts.
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
PART_BYTES = 64 << 20

END = np.uint64(0xA24BAED4963EE407)
WORD, PAIR = range(2)
COUNTS = "bucket int, kind int, keys binary, counts binary"
BUCKETS = "bucket int, words binary, counts binary, filter binary, n_tokens long, n_distinct long"


@dataclass(frozen=True)
class Model:
    parts: list[Broadcast]
    bucket_bits: int
    n_tokens: int
    n_distinct: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, and where each text begins among them."""
    buf, offsets = flat(texts)
    starts, ends, first = word_spans(buf, offsets, NOT_SPACE)
    words = SpanHasher(buf, fold_case=True).spans(starts, ends)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of every token with the one before it."""
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(32) >> np.uint64(32 - bits)).astype(np.int64)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Slices gathered until they hold about ``CHUNK_BYTES`` of text."""
    held, size = [], 0
    for part in slices(batches, "text"):
        held.append(part)
        size += part.column("text").nbytes
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def probe_positions(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits that stand for each key at one level, one probe after the other."""
    first = mix(keys + np.uint64(level * 0xD1342543DE82EF95 % (1 << 64)))
    step = mix(first ^ END) | np.uint64(1)
    for i in range(PROBES):
        yield (first + np.uint64(i) * step) % np.uint64(size)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a filter in which each key stands at level 1 and one more for each doubling of its count."""
    levels = np.log2(counts).astype(np.int64) + 1
    size = max(64, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8)
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for position in probe_positions(keys[levels >= level], level, size):
            bits[position] = True
    return np.packbits(bits, bitorder="little")


def probe_counts(keys: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """The count of each key as far as the filter tells: 0, 1, 2, 4, 8, ..."""
    counts = np.zeros(len(keys), dtype=np.int64)
    left, level = np.arange(len(keys)), 1
    while len(left):
        present = np.ones(len(left), dtype=bool)
        for at in probe_positions(keys[left], level, 8 * len(packed)):
            present &= (packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        left = left[present]
        counts[left] = 1 << (level - 1)
        level += 1
    return counts


def fit(docs: DataFrame, text_col: str = "text") -> Model:
    """Count the tokens and pairs of all texts and broadcast the model."""
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // BUCKET_BYTES).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            tokens = [_tokens(part.column("text"))[0] for part in chunk]
            rows = []
            for kind, keys in ((WORD, np.concatenate(tokens)), (PAIR, np.concatenate([_pairs(t) for t in tokens]))):
                keys, counts = np.unique(keys, return_counts=True)
                bucket = _bucket(keys, bits)
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                rows += [
                    (int(_bucket(k[:1], bits)[0]), kind, k.tobytes(), c.astype("<i4").tobytes())
                    for k, c in zip(np.split(keys, cuts), np.split(counts, cuts)) if len(k)
                ]
            columns = zip(["bucket", "kind", "keys", "counts"], zip(*rows), [pa.int32(), pa.int32(), pa.binary(), pa.binary()])
            yield pa.record_batch({name: pa.array(values, kind) for name, values, kind in columns})

    def build(key: tuple, group: pa.Table) -> pa.Table:
        totals = []
        for kind in (WORD, PAIR):
            own = group.filter(pc.equal(group.column("kind"), kind))
            read = lambda name, dtype: np.frombuffer(b"".join(v.as_py() for v in own.column(name)), dtype)
            totals.append(_merged(read("keys", "<u8"), read("counts", "<i4").astype(np.int64)))
        (words, counts), (pairs, pair_counts) = totals
        row = {
            "bucket": [key[0].as_py()], "words": [words.tobytes()], "counts": [counts.astype("<i8").tobytes()],
            "filter": [build_filter(pairs, pair_counts).tobytes()],
            "n_tokens": [int(counts.sum())], "n_distinct": [len(words)],
        }
        return pa.table(row).cast(pa.schema([("bucket", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()),
                                             ("filter", pa.binary()), ("n_tokens", pa.int64()), ("n_distinct", pa.int64())]))

    built = cut_lineage(texts.mapInArrow(count, COUNTS).groupBy("bucket").applyInArrow(build, BUCKETS))
    total = built.agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
    context, parts, held, size = docs.sparkSession.sparkContext, [], {}, 0
    for row in built.toLocalIterator():
        held[row["bucket"]] = (bytes(row["words"]), bytes(row["counts"]), bytes(row["filter"]))
        size += sum(map(len, held[row["bucket"]]))
        if size >= PART_BYTES:
            parts.append(context.broadcast(held))
            held, size = {}, 0
    parts.append(context.broadcast(held))
    return Model(parts, bits, total[0] or 0, total[1] or 0)


def _opened(part: Broadcast, only: bool) -> dict:
    """A part's content. A worker keeps what it has read, so unless it is the only part, let go of it."""
    content = part.value
    if not only:
        vars(part).pop("_value", None)
    return content


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Replace the text of every row by ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the sum of log10((count + 1) / (N + V + 1)) over the tokens;
    ``score`` is the log10 probability of the text under the model.
    """
    kept = [c for c in docs.columns if c != text_col]
    parts, bits, mass = model.parts, model.bucket_bits, model.n_tokens + model.n_distinct + 1

    def counts_of(words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of sorted distinct words and pairs, from one part of the model at a time."""
        word_counts, pair_counts = np.zeros(len(words), np.int64), np.zeros(len(pairs), np.int64)
        word_cuts, pair_cuts = (np.searchsorted(_bucket(keys, bits), np.arange((1 << bits) + 1)) for keys in (words, pairs))
        for part in parts:
            for bucket, (known, counts, packed) in _opened(part, len(parts) == 1).items():
                known, counts = np.frombuffer(known, "<u8"), np.frombuffer(counts, "<i8")
                own = slice(word_cuts[bucket], word_cuts[bucket + 1])
                if len(known):
                    at = np.minimum(np.searchsorted(known, words[own]), len(known) - 1)
                    word_counts[own] = np.where(known[at] == words[own], counts[at], 0)
                own = slice(pair_cuts[bucket], pair_cuts[bucket + 1])
                pair_counts[own] = probe_counts(pairs[own], np.frombuffer(packed, np.uint8))
        return word_counts, pair_counts

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            texts = [_tokens(part.column("text")) for part in chunk]
            tokens = np.concatenate([t for t, _ in texts])
            words, word_at = np.unique(tokens, return_inverse=True)
            pairs, pair_at = np.unique(np.concatenate([_pairs(t) for t, _ in texts]), return_inverse=True)
            word_counts, pair_counts = counts_of(words, pairs)
            single = (word_counts[word_at] + 1) / mass
            history = np.concatenate([[0], word_counts[word_at[:-1]]])
            done = 0
            for part, (own, first) in zip(chunk, texts):
                here = slice(done, done + len(own))
                before = history[here].copy()
                before[0] = word_counts[np.searchsorted(words, END)]
                pair = np.minimum(pair_counts[pair_at[here]] / np.maximum(before, 1), 1.0)
                smooth = np.where(before > 0, PAIR_SHARE * pair + (1 - PAIR_SHARE) * single[here], single[here])
                yield pa.record_batch({c: part.column(c) for c in kept} | {
                    "n_tokens": pa.array(np.diff(first)),
                    "n_known": pa.array(sums(word_counts[word_at[here]] > 0, first)),
                    "base_score": pa.array(sums(np.log10(single[here]), first, np.float64)),
                    "score": pa.array(sums(np.log10(smooth), first, np.float64)),
                })
                done += len(own)

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    rows = docs.select(*kept, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(scored, f"{fields}n_tokens long, n_known long, base_score double, score double")
