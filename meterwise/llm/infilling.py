"""Fill-in-the-middle training texts, cut with a wavelet matrix over character classes.

A text is cut into prefix, middle and suffix at borders of words, lines or sentences. A
model reads prefix and suffix and learns to write the middle.

Every character has a class: inside a word, last of a word, last of a word that ends a
sentence, blank, or line feed. A wavelet matrix over the classes of many texts tells how
many characters of a class stand before any position. The borders of words before a position
are the ranks of both word-end classes together, those of lines the rank of line feeds. A
bisection on these counts finds the place of the n-th border, for all cuts of a batch at once.

Defined cases: a null text is empty; an empty text has no units and stays plain, as does a
text that holds one of the three markers; white space after the last word is a unit of its
own; a null key is a key like any other, so repeated rows are cut alike; a very long text is
a batch of its own, and takes some ten times its length in memory; an empty table gives an
empty one. Columns besides key and text are not carried over, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.textbytes import NOT_SPACE, flat, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
FILL_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

INSIDE, WORD_END, SENTENCE_END, BLANK, LINE_FEED = range(5)
CLASS_BITS = 3
# A unit ends with a character of one of these classes.
UNIT_ENDS = {"word": (WORD_END, SENTENCE_END), "sentence": (SENTENCE_END,), "line": (LINE_FEED,)}


class BitRanks:
    """Counts the ones before any position of a row of bits."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks of every value in a sequence of small numbers, one row of bits for each binary digit."""

    def __init__(self, values: np.ndarray, bits: int = CLASS_BITS):
        self.rows: list[tuple[BitRanks, int]] = []
        for digit in reversed(range(bits)):
            ones = (values >> digit & 1).astype(bool)
            self.rows.append((BitRanks(ones), len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each position."""
        first = np.zeros(1, dtype=np.int64)
        for digit, (row, zeros) in zip(reversed(range(len(self.rows))), self.rows):
            if value >> digit & 1:
                first, at = zeros + row.ones(first), zeros + row.ones(at)
            else:
                first, at = first - row.ones(first), at - row.ones(at)
        return at - first


def character_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character of all texts, and where each text begins and the last ends."""
    raw, offsets = flat(texts)
    leading = (raw & 0xC0) != 0x80
    borders = np.concatenate([[0], np.cumsum(leading)])[offsets]
    chars = raw[leading]
    in_word = NOT_SPACE[chars]
    last = in_word.copy()
    last[:-1] &= ~in_word[1:]
    ends = borders[1:][borders[1:] > borders[:-1]] - 1
    last[ends] = in_word[ends]
    classes = np.where(in_word, INSIDE, BLANK).astype(np.uint8)
    classes[chars == ord("\n")] = LINE_FEED
    classes[last] = np.where(np.isin(chars[last], list(b".!?")), SENTENCE_END, WORD_END)
    return classes, borders


def place_cuts(texts: pa.Array, draws: list[np.ndarray], unit: str = "word") -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of units n of each text, and for each draw the end of its unit number ``draw % (n + 1)``.

    Positions are in characters from the text's start.
    """
    classes, borders = character_classes(texts)
    matrix, starts, ends = WaveletMatrix(classes), borders[:-1], borders[1:]

    def closed(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in UNIT_ENDS[unit])

    before = closed(starts)
    # A text that goes on after its last border has one more unit.
    left_open = (ends > starts) & ~np.isin(classes[np.maximum(ends, 1) - 1] if len(classes) else ends, UNIT_ENDS[unit])
    units = closed(ends) - before + left_open
    places = []
    for draw in draws:
        wanted = draw % (units + 1)
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            half = (low + high) >> 1
            short = closed(half) - before < wanted
            low, high = np.where(short & (low < high), half + 1, low), np.where(short, high, half)
        places.append(low - starts)
    return units, places


def _cuts(text: Column, first: Column, second: Column, unit: str) -> Column:
    @F.arrow_udf("struct<n:long,low:int,high:int>")
    def cut(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for part in parts:
            found = [(np.zeros(0), np.zeros(0), np.zeros(0))]
            for piece in slices(iter([pa.RecordBatch.from_arrays(list(part), ["text", "a", "b"])]), "text"):
                units, (a, b) = place_cuts(piece["text"], [piece[c].to_numpy() for c in "ab"], unit)
                found.append((units, np.minimum(a, b), np.maximum(a, b)))
            n, low, high = (np.concatenate(column) for column in zip(*found))
            yield pa.StructArray.from_arrays(
                [pa.array(n.astype(np.int64)), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["n", "low", "high"]
            )

    return cut(text, first, second)


def infill(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "word", seed: int = SEED,
           fill_percent: int = FILL_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: ``id, text, n, form, prefix, middle, suffix, output``.

    ``n`` counts the units. ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix,
    middle) or ``spm`` (suffix first); ``fill_percent`` of the texts are cut, and
    ``suffix_first_percent`` of these put the suffix first. All choices come from a hash of the
    seed and the key, so that reruns agree. The three pieces are null for plain texts.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.sha2(key, 256).alias("hash"))
    h1, h2, h3, h4 = (F.conv(F.substring("hash", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    text, low, high = F.col("text"), F.col("cut.low"), F.col("cut.high")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (h3 % 100 >= fill_percent), "plain").when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = rows.withColumn("cut", _cuts(text, h1, h2, unit)).withColumn("form", form)
    filled = F.col("form") != "plain"
    pieces = {
        "prefix": F.when(filled, F.substring(text, F.lit(1), low)),
        "middle": F.when(filled, F.substring(text, low + 1, high - low)),
        "suffix": F.when(filled, F.substring(text, high + 1, F.length(text))),
    }
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(text)
    )
    return cut.withColumns(pieces).select("id", "text", "cut.n", "form", *pieces, output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from: the pieces behind their markers, in order."""

    def piece(marker: str) -> Column:
        behind = F.substring_index(output, marker, -1)
        for other in {PREFIX, SUFFIX, MIDDLE} - {marker}:
            behind = F.substring_index(behind, other, 1)
        return behind

    return F.when(form == "plain", output).otherwise(F.concat(piece(PREFIX), piece(MIDDLE), piece(SUFFIX)))
