"""Benchmark decontamination with a positional inverted index of the corpus.

:func:`build_index` turns blocks of documents into postings: for every term, the
sorted positions at which it stands. :func:`search` looks up the phrases of test
items. In each block it starts from the postings of a phrase's rarest term and
intersects them, shifted by the term's place in the phrase, with the postings of
the next rarer ones. A phrase with one term that the block lacks ends at once.
An intersection may allow each term a few words of slack, which gives proximity
matches beside the exact ones.

The index is partitioned by document, so neither building nor searching it moves
postings between machines. Test items are sent to the workers in blocks of
bounded size, which are searched one after the other.

A phrase is a window of consecutive words of an item. An item with fewer words
is one phrase; an item without words has none. Words are runs of digits, letters
and non-ASCII characters, with A-Z folded to a-z.

Defined cases: null text has no words; repeated documents are each returned;
items that share an id count as one item; a null item id reads as empty text;
an empty table on either side gives no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.textbytes import SpanHasher, flat, slices, word_spans

WINDOW_WORDS = 10
SLACK_WORDS = 2
# Test phrases are sent to the workers in blocks of about this many words.
ITEM_BLOCK_WORDS = 1 << 20
# Empty positions between two documents, so that no match spans both.
GAP = 64

TERM_BYTES = np.zeros(256, dtype=bool)
for first, last in (("0", "9"), ("A", "Z"), ("a", "z")):
    TERM_BYTES[ord(first) : ord(last) + 1] = True
TERM_BYTES[0x80:] = True

MATCHES = "array<struct<item:string,first_word:int,end_word:int,exact:boolean>>"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    buf, offsets = flat(texts)
    starts, ends, first = word_spans(buf, offsets, TERM_BYTES)
    return SpanHasher(buf, fold_case=True).spans(starts, ends), first


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per block of documents, with the postings of every term in it.

    ``terms`` holds sorted 64-bit hashes of terms, ``begins`` where the postings
    of each begin, ``positions`` the postings, ``words`` the words per document.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, first = _terms(part.column("text"))
            counts = np.diff(first)
            place = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)) * GAP, counts)
            order = np.argsort(hashes, kind="stable")
            terms, begins = np.unique(hashes[order], return_index=True)
            ids = part.column("id")
            yield pa.record_batch({
                "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                "words": pa.array([counts.astype("<i8").tobytes()], pa.binary()),
                "terms": pa.array([terms.astype("<u8").tobytes()], pa.binary()),
                "begins": pa.array([np.append(begins, len(hashes)).astype("<i8").tobytes()], pa.binary()),
                "positions": pa.array([place[order].astype("<u4").tobytes()], pa.binary()),
            })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(index, f"ids array<{kind}>, words binary, terms binary, begins binary, positions binary")


def phrases(ids: list[str], texts: list[str | None], window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all items as rows of term hashes, with their lengths and their item's number."""
    hashes, first = _terms(pa.array(texts, pa.string()))
    rows, lengths, items = [], [], []
    for item, (a, b) in enumerate(zip(first, first[1:])):
        size = min(window, b - a)
        for start in range(a, b - size + 1 if size else a):
            rows.append(np.pad(hashes[start : start + size], (0, window - size)))
            lengths.append(size)
            items.append(item)
    return np.array(rows, dtype=np.uint64).reshape(-1, window), np.array(lengths, dtype=np.int64), np.array(items, dtype=np.int64)


def intersect(terms: np.ndarray, begins: np.ndarray, positions: np.ndarray, windows: np.ndarray,
              lengths: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(window, start, exact)`` for every place where a window's terms stand in order."""
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    if not len(terms) or not len(windows):
        return nothing
    used = np.arange(windows.shape[1]) < lengths[:, None]
    term = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    alive = np.flatnonzero(((terms[term] == windows) | ~used).all(axis=1))
    if not len(alive):
        return nothing
    term, used = term[alive], used[alive]
    frequency = np.where(used, begins[term + 1] - begins[term], np.iinfo(np.int64).max)
    rarest = np.argsort(frequency, axis=1, kind="stable")

    lead = np.take_along_axis(term, rarest[:, :1], axis=1)[:, 0]
    count = begins[lead + 1] - begins[lead]
    window = np.repeat(np.arange(len(alive)), count)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
    start = positions[begins[lead][window] + nth].astype(np.int64) - rarest[window, 0]
    exact = np.ones(len(window), dtype=bool)
    # Postings of all terms in one sorted sequence: the term's number, then the position.
    postings = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(begins)) << 32 | positions
    for nth_rarest in range(1, windows.shape[1]):
        place = rarest[window, nth_rarest]
        more = used[window, place]
        wanted = (term[window, place] << 32) + start + place
        near = np.searchsorted(postings, wanted - slack)
        found = (near < len(postings)) & (postings[np.minimum(near, len(postings) - 1)] <= wanted + slack)
        at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
        exact &= ~more | (postings[at] == wanted)
        kept = (found | ~more) & (start + place >= 0)
        window, start, exact = window[kept], start[kept], exact[kept]
    return alive[window], start, exact


def _item_blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> list:
    """Broadcasts of bounded size that together hold the phrases of all items."""
    context, blocks, ids, texts, words = items.sparkSession.sparkContext, [], [], [], 0
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    for row in rows.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        words += len(row["text"] or "") // 2 + 1
        if words >= ITEM_BLOCK_WORDS // window:
            blocks.append(context.broadcast((ids, *phrases(ids, texts, window))))
            ids, texts, words = [], [], 0
    if ids:
        blocks.append(context.broadcast((ids, *phrases(ids, texts, window))))
    return blocks


def search(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
           window: int = WINDOW_WORDS, slack: int = SLACK_WORDS) -> DataFrame:
    """One row per indexed document: ``id``, ``n_words``, ``n_hit`` and its ``matches``.

    ``n_hit`` counts the words inside exact matches. A match gives the item and
    the words it spans; overlapping matches of one item are joined.
    """
    if window + 2 * slack >= GAP:
        raise ValueError(f"window and slack must span fewer than {GAP} words")
    blocks = _item_blocks(items, id_col, text_col, window)
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids").slice(row, 1).flatten()
                read = lambda name, dtype: np.frombuffer(batch.column(name)[row].as_py(), dtype=dtype)
                words = read("words", "<i8")
                begins_at = np.cumsum(words) - words + np.arange(len(words)) * GAP
                found: dict[int, dict[tuple[str, bool], list[list[int]]]] = {}
                for block in blocks:
                    names, windows, lengths, owner = block.value
                    which, start, exact = intersect(
                        read("terms", "<u8"), read("begins", "<i8"), read("positions", "<u4"), windows, lengths, slack
                    )
                    order = np.argsort(start, kind="stable")
                    doc = np.searchsorted(begins_at, start + slack, side="right") - 1
                    for i in order:
                        first = max(0, int(start[i] - begins_at[doc[i]]))
                        end = min(int(words[doc[i]]), int(start[i] - begins_at[doc[i]] + lengths[which[i]]))
                        runs = found.setdefault(int(doc[i]), {}).setdefault((names[owner[which[i]]], bool(exact[i])), [])
                        if runs and first <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], end)
                        else:
                            runs.append([first, end])
                hits = np.zeros(len(words), dtype=np.int64)
                matches: list[list[dict]] = [[] for _ in words]
                for doc, by_item in found.items():
                    covered = np.zeros(words[doc], dtype=bool)
                    for (item, is_exact), runs in sorted(by_item.items()):
                        for a, b in runs:
                            covered[a:b] |= is_exact
                            matches[doc].append({"item": item, "first_word": a, "end_word": b, "exact": is_exact})
                    hits[doc] = covered.sum()
                struct = pa.struct([("item", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("exact", pa.bool_())])
                yield pa.record_batch({
                    "id": ids, "n_words": pa.array(words), "n_hit": pa.array(hits),
                    "matches": pa.array(matches, pa.list_(struct)),
                })

    return index.mapInArrow(find, f"id {kind}, n_words long, n_hit long, matches {MATCHES}")
