"""Exact substring de-duplication by a depth-limited radix sort of suffixes.

A byte is removed if it lies in a window of ``WINDOW`` bytes that also starts
somewhere else in the corpus. Sorting all suffixes only as deep as a window
would bring equal windows together. This module does so by passes over digits,
the most significant one first: each pass splits the groups of the one before,
and a suffix that is alone in its group leaves. What is grouped after the last
digit are exactly the repeated windows.

The first digit is chosen so that few suffixes need a row. Every window holds
128 grams of 73 bytes, and the one with the lowest hash is its anchor. Equal
windows have equal anchors at equal places, and neighbouring windows mostly
share theirs, so one row stands for some 60 suffixes. The passes are:

1. the anchor gram. Most anchors occur once and leave with all their windows.
2. the anchor's surroundings, as far as its windows reach. If they repeat, all
   these windows do. This settles the inside of long repeated passages.
3. the windows themselves, by their first and then their second half. Only
   anchors that stand in different surroundings get here, which are those at the
   edges of repeated passages, and only once for each of the surroundings.

Texts travel compressed, in blocks of about a megabyte. Digits travel as sorted
arrays, in buckets by their leading bits. Digits that repeat inside a block are
counted there, so a passage shared by any number of documents reaches its bucket
once per block.

Defined cases: null text is empty; texts shorter than a window keep every byte;
repeated rows are copies of each other; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.textbytes import SpanHasher, flat, mix, slices
from meterwise.session import cut_lineage

WINDOW = 200
GRAMS = 128  # grams in a window, a power of two
# A bucket gets the digits of about this many bytes of text.
BUCKET_BYTES = 32 << 20

PLACE = np.uint64(0xFFFFFFFF)
DIGITS = "kind int, bucket int, block long, digits binary, notes binary"
FLAGS = "kind int, bucket int, block long, flags binary"
ANCHOR, AROUND, WHOLE = range(3)
SEVERAL = 4
# How the two digits of each kind are sent: 96 bits tell windows apart at any size.
WIDTHS = {ANCHOR: ("<u8", "<u8"), AROUND: ("<u8", "<u4"), WHOLE: ("<u8", "<u4")}


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents in blocks: their ids, their lengths in bytes, and their texts compressed as one."""
    kind = docs.schema[id_col].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        squeeze = zstandard.ZstdCompressor(level=5)
        for part in slices(batches, "text"):
            buf, offsets = flat(part.column("text"))
            ids = part.column("id")
            yield pa.record_batch({
                "block": pa.array([number], pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "lengths": pa.array([np.diff(offsets).astype("<i8").tobytes()], pa.binary()),
                "bytes": pa.array([len(buf)], pa.int64()),
                "texts": pa.array([squeeze.compress(buf.tobytes())], pa.binary()),
            })
            number += 1

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(blocks, f"block long, ids array<{kind}>, lengths binary, bytes long, texts binary")


class Suffixes:
    """The anchors and windows of one block of texts."""

    def __init__(self, row: dict, window: int = WINDOW):
        self.window = window
        self.buf = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"]) if row["bytes"] else b"", np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(row["lengths"], "<i8"))]).astype(np.int64)
        self.anchor = self.low = self.high = np.zeros(0, dtype=np.int64)
        if len(self.buf) < window:
            return
        self.hasher = SpanHasher(self.buf)
        grams = self.hasher.windows(window - GRAMS + 1)
        lowest = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        step = 1
        while step < GRAMS:
            lowest = np.minimum(lowest[:-step], lowest[step:])
            step *= 2
        change = np.zeros(len(self.buf) + 1, dtype=np.int8)
        long = np.diff(self.offsets) >= window
        np.add.at(change, self.offsets[:-1][long], 1)
        np.add.at(change, self.offsets[1:][long] - window + 1, -1)
        start = np.flatnonzero(np.cumsum(change[: len(lowest)], dtype=np.int8))
        if not len(start):
            return
        anchor = (lowest[start] & PLACE).astype(np.int64)
        begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        self.anchor, self.low = anchor[begins], start[begins]
        self.high = start[np.append(begins[1:], len(start)) - 1]
        self.grams = grams[self.anchor]
        doc = np.searchsorted(self.offsets, self.anchor, side="right") - 1
        self.left = np.maximum(self.anchor - GRAMS + 1, self.offsets[doc])
        self.right = np.minimum(self.anchor + window, self.offsets[doc + 1])

    def anchors(self) -> np.ndarray:
        around = self.surroundings()
        return np.stack([self.grams, mix(around[:, 0] + around[:, 1])], axis=1)

    def surroundings(self) -> np.ndarray:
        reach = ((self.anchor - self.left) << 32 | (self.right - self.anchor)).astype(np.uint64)
        before, after = self.hasher.spans(self.left, self.anchor), self.hasher.spans(self.anchor, self.right)
        return np.stack([mix(before + reach), mix(after ^ reach) & PLACE], axis=1)

    def starts(self, which: np.ndarray) -> np.ndarray:
        """Starts of all windows of the chosen anchors."""
        count = (self.high - self.low + 1)[which]
        return np.repeat(self.low[which] - (np.cumsum(count) - count), count) + np.arange(count.sum())

    def windows(self, starts: np.ndarray) -> np.ndarray:
        half = starts + self.window // 2
        first, second = self.hasher.spans(starts, half), self.hasher.spans(half, starts + self.window)
        return np.stack([mix(first + (second >> np.uint64(32))), second & PLACE], axis=1)


def _distinct(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct rows of digits, for each row its place among them, and their counts."""
    order = np.lexsort(digits.T[::-1]) if digits.shape[1] > 1 else np.argsort(digits[:, 0], kind="stable")
    ordered = digits[order]
    new = np.ones(len(digits), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(digits), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place, minlength=int(new.sum()))


def _bucket_of(digits: np.ndarray, bits: int) -> np.ndarray:
    return digits[:, 0] >> np.uint64(32) >> np.uint64(32 - bits)


def _send(kind: int, block: int, digits: np.ndarray, bits: int) -> Iterator[tuple]:
    """A block's distinct digits, cut into buckets by their leading bits.

    Of an anchor's surroundings, one goes with it, and a mark if it has several.
    """
    distinct, place, counts = _distinct(digits[:, :1] if kind == ANCHOR else digits)
    notes = np.minimum(counts, 2).astype(np.uint8)
    if kind == ANCHOR:
        around = np.empty(len(distinct), np.uint64)
        around[place] = digits[:, 1]
        notes[place[around[place] != digits[:, 1]]] |= SEVERAL
        distinct = np.stack([distinct[:, 0], around], axis=1)
    bucket = _bucket_of(distinct, bits)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for part, some in zip(np.split(distinct, cuts), np.split(notes, cuts)):
        if len(part):
            yield kind, int(_bucket_of(part[:1], bits)[0]), block, _written(kind, part), some.tobytes()


def _written(kind: int, digits: np.ndarray) -> bytes:
    return b"".join(column.astype(width).tobytes() for column, width in zip(digits.T, WIDTHS[kind]))


def _read(kind: int, written: bytes, count: int) -> np.ndarray:
    first, second = WIDTHS[kind]
    columns = np.frombuffer(written, first, count), np.frombuffer(written, second, offset=8 * count)
    return np.stack([c.astype(np.uint64) for c in columns], axis=1)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


DIGIT_SCHEMA = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("digits", pa.binary()), ("notes", pa.binary())])
FLAG_SCHEMA = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("flags", pa.binary())])


def radix_repeats(digits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which rows of digits occur at least twice, by one pass for each digit.

    A pass sorts the rows that are left by group and digit and drops those whose
    new group holds a single occurrence.
    """
    alive = np.arange(len(digits))
    group = np.zeros(len(digits), dtype=np.int64)
    for digit in digits.T:
        order = np.lexsort((digit[alive], group))
        alive, group = alive[order], group[order]
        new = np.ones(len(alive), dtype=bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[alive[1:]] != digit[alive[:-1]])
        group = np.cumsum(new) - 1
        several = np.bincount(group, weights=counts[alive])[group] >= 2 if len(alive) else new
        alive, group = alive[several], group[several]
    repeated = np.zeros(len(digits), dtype=bool)
    repeated[alive] = True
    return repeated


def _judge(group: pa.Table) -> pa.Table:
    """Tell each block two things about each of the digits that it sent.

    The first is whether they repeat in the corpus. The second is, for an anchor,
    whether it stands in several surroundings, and for other digits, whether this
    block is the one that speaks for all their occurrences.
    """
    kind = group.column("kind")[0].as_py()
    sent = [_read(kind, d.as_py(), len(n.as_py())) for d, n in zip(group.column("digits"), group.column("notes"))]
    notes = np.frombuffer(b"".join(c.as_py() for c in group.column("notes")), np.uint8)
    digits = np.concatenate(sent)
    if kind == ANCHOR:
        repeated = radix_repeats(digits[:, :1], notes & 3)
        distinct, place, _ = _distinct(digits[:, :1])
        around = np.empty(len(distinct), np.uint64)
        around[place] = digits[:, 1]
        several = np.zeros(len(distinct), bool)
        several[place[(around[place] != digits[:, 1]) | (notes & SEVERAL > 0)]] = True
        second = several[place]
    else:
        repeated = radix_repeats(digits, notes)
        distinct, place, _ = _distinct(digits)
        speaker = np.full(len(distinct), len(digits))
        np.minimum.at(speaker, place, np.arange(len(digits)))
        second = speaker[place] == np.arange(len(digits))
    cuts = np.cumsum([len(s) for s in sent])[:-1]
    flags = [np.packbits([a, b], axis=1).tobytes() for a, b in zip(np.split(repeated, cuts), np.split(second, cuts))]
    return pa.table([*(group.column(c) for c in ("kind", "bucket", "block")), pa.array(flags, pa.binary())], schema=FLAG_SCHEMA)


def _flags(answers: dict, kind: int, digits: np.ndarray, bits: int) -> np.ndarray:
    """What the buckets say about each of a block's digits, as two rows of booleans."""
    distinct, place, _ = _distinct(digits[:, :1] if kind == ANCHOR else digits)
    bucket = _bucket_of(distinct, bits)
    said = np.zeros((2, len(distinct)), dtype=bool)
    for b in np.unique(bucket):
        inside = np.flatnonzero(bucket == b)
        flags = np.frombuffer(answers[kind, int(b)], np.uint8).reshape(2, -1)
        said[:, inside] = np.unpackbits(flags, axis=1, count=len(inside))
    return said[:, place]


def _settle(text: Suffixes, answers: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors have only repeated windows, and the starts of the windows to compare."""
    repeated, several = _flags(answers, ANCHOR, text.anchors(), bits)
    settled, speaks = _flags(answers, AROUND, text.surroundings(), bits)
    return settled, text.starts(repeated & several & (speaks | ~settled))


def _rows(table: pa.Table) -> Iterator[dict]:
    for batch in table.to_batches():
        for i in range(batch.num_rows):
            yield {n: batch.column(n)[i].as_py() for n in ("block", "lengths", "bytes", "texts")} | {"ids": batch.column("ids").slice(i, 1).flatten()}


def _answers(table: pa.Table) -> dict:
    return {(k, b): f for k, b, f in zip(*(table.column(c).to_pylist() for c in ("kind", "bucket", "flags")))}


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every repeated window out of every document.

    Returns one row per document: ``id``, ``n_bytes``, ``n_removed``, the removed
    ``spans`` (start and end in bytes) and the remaining bytes as ``kept``.
    """
    if window < 2 * GRAMS - GRAMS // 2:
        raise ValueError(f"windows need at least {2 * GRAMS - GRAMS // 2} bytes")
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = cut_lineage(pack(docs, id_col, text_col))
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    bits = max(0, (size // BUCKET_BYTES).bit_length())

    def first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(pa.Table.from_batches([batch])):
                text = Suffixes(row, window)
                if len(text.anchor):
                    sent = [*_send(ANCHOR, row["block"], text.anchors(), bits), *_send(AROUND, row["block"], text.surroundings(), bits)]
                    yield _table(sent, DIGIT_SCHEMA)

    def last_digits(key, block: pa.Table, said: pa.Table) -> pa.Table:
        rows, answers = [], _answers(said)
        for row in _rows(block):
            text = Suffixes(row, window)
            if len(text.anchor):
                rows += _send(WHOLE, row["block"], text.windows(_settle(text, answers, bits)[1]), bits)
        return pa.Table.from_batches([_table(rows, DIGIT_SCHEMA)])

    def cut(key, block: pa.Table, said: pa.Table) -> pa.Table:
        answers, out = _answers(said), []
        for row in _rows(block):
            text = Suffixes(row, window)
            change = np.zeros(len(text.buf) + 1, dtype=np.int32)
            if len(text.anchor):
                settled, starts = _settle(text, answers, bits)
                starts = starts[_flags(answers, WHOLE, text.windows(starts), bits)[0]]
                np.add.at(change, np.concatenate([text.low[settled], starts]), 1)
                np.add.at(change, np.concatenate([text.high[settled], starts]) + window, -1)
            removed = np.cumsum(change[:-1]) > 0
            spans, kept = [], []
            for a, b in zip(text.offsets, text.offsets[1:]):
                gone = removed[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(text.buf[a:b][~gone].tobytes() if len(edges) else text.buf[a:b].tobytes())
            struct = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            out.append(pa.record_batch({
                "id": row["ids"], "n_bytes": pa.array(np.diff(text.offsets)),
                "n_removed": pa.array([sum(s["end"] - s["start"] for s in own) for own in spans], pa.int64()),
                "spans": pa.array(spans, pa.list_(struct)), "kept": pa.array(kept, pa.binary()),
            }))
        return pa.Table.from_batches(out)

    by_block = blocks.groupBy("block")
    first = blocks.mapInArrow(first_digits, DIGITS).groupBy("kind", "bucket").applyInArrow(_judge, FLAGS)
    first = cut_lineage(first)
    last = by_block.cogroup(first.groupBy("block")).applyInArrow(last_digits, DIGITS)
    last = cut_lineage(last.groupBy("kind", "bucket").applyInArrow(_judge, FLAGS))
    result = f"id {kind}, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"
    return by_block.cogroup(first.union(last).groupBy("block")).applyInArrow(cut, result)
