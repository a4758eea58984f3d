"""Quality rules from how far a document's profile lies from its language.

A document's profile is two histograms: its characters by class, and its common
words, with one bin for all others. The reference of a language is the sum of the profiles of its documents
over the whole corpus. A document is rejected if the Jensen-Shannon distance of
either histogram from the reference exceeds a limit. Short documents have noisy
histograms, so each comparison needs a minimum length, and the limit for words is
wider for texts of few words.

Plain counts come with the profile: words, symbols, repeated lines and words in
repeated runs. Documents that fail the base rules on them do not shape a
reference and are never kept.

Defined cases: null text has no words and fails the base rules; a null language
is a language of its own; a language without any document that passes the base
rules has no reference, and its documents are judged by the base rules alone;
repeated rows are each returned; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.textbytes import NOT_SPACE, SpanHasher, flat, mix, slices, sums, word_spans
from meterwise.session import broadcast_if_small, cut_lineage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
RUN_WORDS = 8
SYMBOLS = b"#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and in is that to it for was on are with as be at by this from or an which not you have
der die das und ist zu den von mit sich des auf für im dem nicht ein eine als auch es er sie
le la les et est des en un une du dans que qui pour pas par sur au avec plus ne se ce il
el los las y que de es una por con para del se no su al lo como más o pero sus le ha
""".split()

# A comparison needs this many characters or words to be meaningful.
MIN_CHARS = 200
MIN_COMPARED_WORDS = 40
MAX_CHAR_DISTANCE = 0.30
# A text of n words lies about 2.4 / sqrt(n) from its own language by chance, and a
# list without common words 0.3 or more at any length. The limit runs between the two.
MAX_WORD_DISTANCE = 0.20
WORD_DISTANCE_NOISE = 1.0

CLASSES = ["lower", "upper", "digit", "space", "punctuation", "symbol", "other"]
_CLASS = np.full(256, CLASSES.index("other"), dtype=np.uint8)
_CLASS[0x21:0x7F] = CLASSES.index("symbol")
_CLASS[[*b"abcdefghijklmnopqrstuvwxyz"]] = CLASSES.index("lower")
_CLASS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = CLASSES.index("upper")
_CLASS[[*b"0123456789"]] = CLASSES.index("digit")
_CLASS[~NOT_SPACE] = CLASSES.index("space")
_CLASS[[*b".,;:!?'\"()-"]] = CLASSES.index("punctuation")
# Letters outside ASCII are lower-case letters for this purpose.
_CLASS[0xC3] = CLASSES.index("lower")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_CHAR = (np.arange(256) & 0xC0) != 0x80
_LETTERS = np.isin(_CLASS, [CLASSES.index("lower"), CLASSES.index("upper")]) | (np.arange(256) >= 0x80)

PROFILE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, chars array<long>, common array<long>"


def _earlier_equal(hashes: np.ndarray) -> np.ndarray:
    """Whether an equal hash stands earlier in the array."""
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(hashes), dtype=bool)
    same[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return same


def _words_in_repeated_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, its words inside runs of ``RUN_WORDS`` words that it holds at least twice."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(words) < RUN_WORDS:
        return np.zeros(len(counts), dtype=np.int64)
    run = np.zeros(len(words) - RUN_WORDS + 1, dtype=np.uint64)
    for i in range(RUN_WORDS):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(run)]
    start = np.flatnonzero(owner[: len(run)] == owner[RUN_WORDS - 1 :])
    run = mix(run[start]) + mix(owner[start].astype(np.uint64) + np.uint64(1))
    order = np.argsort(run)
    same = run[order[1:]] == run[order[:-1]]
    repeated = start[order[np.append(same, False) | np.append(False, same)]] if len(run) else start
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + RUN_WORDS, -1)
    return sums(np.cumsum(change[:-1]) > 0, first)


def measure(texts: pa.Array, common_words: list[str]) -> dict[str, pa.Array]:
    """The counts and histograms of each text."""
    buf, offsets = flat(texts)
    n = len(offsets) - 1
    hasher = SpanHasher(buf, fold_case=False)
    starts, ends, first = word_spans(buf, offsets, NOT_SPACE)
    words = hasher.spans(starts, ends)

    lines, line_ends, line_first = word_spans(buf, offsets, np.arange(256) != ord("\n"))
    with_word = np.searchsorted(starts, lines) < np.searchsorted(starts, line_ends)
    line_owner = np.repeat(np.arange(n), np.diff(line_first))
    keys = hasher.spans(lines, line_ends) + mix(line_owner.astype(np.uint64) + np.uint64(1))
    repeated_line = np.zeros(len(lines), dtype=bool)
    repeated_line[with_word] = _earlier_equal(keys[with_word])

    classes = np.bincount(
        np.repeat(np.arange(n), np.diff(offsets)) * len(CLASSES) + _CLASS[buf],
        weights=_IS_CHAR[buf], minlength=n * len(CLASSES),
    ).reshape(n, -1)

    listed, listed_first = _terms_of(pa.array(common_words))
    place = np.argsort(listed)
    terms, terms_first = _terms_of(texts)
    at = np.minimum(np.searchsorted(listed[place], terms), len(place) - 1)
    known = listed[place][at] == terms
    owner = np.repeat(np.arange(n), np.diff(terms_first))
    # All other words share the last place.
    term = np.where(known, place[at], len(place))
    common = np.bincount(owner * (len(place) + 1) + term, minlength=n * (len(place) + 1)).reshape(n, -1)

    lists = lambda table: pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1) * table.shape[1], pa.int32()), pa.array(table.ravel().astype(np.int64))
    )
    return {
        "n_words": pa.array(np.diff(first)),
        "word_chars": pa.array(sums(_IS_CHAR[buf] & NOT_SPACE[buf], offsets)),
        "n_symbols": pa.array(sums(_IS_SYMBOL[buf], offsets)),
        "n_dup_lines": pa.array(sums(repeated_line, line_first)),
        "n_repeat_words": pa.array(_words_in_repeated_runs(words, first)),
        "chars": lists(classes),
        "common": lists(common),
    }


def _terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters in each text, with case folded."""
    buf, offsets = flat(texts)
    starts, ends, first = word_spans(buf, offsets, _LETTERS)
    return SpanHasher(buf, fold_case=True).spans(starts, ends), first


def profile(docs: DataFrame, text_col: str = "text", common_words: list[str] | None = None) -> DataFrame:
    """Replace the text of every row by its counts and histograms; all other columns stay."""
    words = list(dict.fromkeys(common_words or COMMON_WORDS))
    kept = [c for c in docs.columns if c != text_col]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            columns = {c: part.column(c) for c in kept} | measure(part.column(text_col), words)
            yield pa.record_batch(columns)

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, F.col(text_col).cast("string").alias(text_col)).mapInArrow(measured, f"{fields}, {PROFILE}")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, n: total + n)


def jensen_shannon_distance(a: Column, b: Column) -> Column:
    """The distance of two histograms, from 0 (equal shares) to 1 (nothing in common)."""
    shares = F.zip_with(F.transform(a, lambda n: n / _total(a)), F.transform(b, lambda n: n / _total(b)), lambda p, q: F.struct(p.alias("p"), q.alias("q")))

    def part(x: Column, other: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

    divergence = F.aggregate(shares, F.lit(0.0), lambda total, s: total + part(s["p"], s["q"]) + part(s["q"], s["p"]))
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def references(profiled: DataFrame, language: str = "lang") -> DataFrame:
    """The summed histograms of each language's documents that pass the base rules."""
    def summed(name: str, size: int) -> Column:
        return F.array(*(F.sum(F.col(name)[i].cast("double")) for i in range(size)))

    sizes = {"chars": len(CLASSES), "common": len(dict.fromkeys(COMMON_WORDS)) + 1}
    return (
        profiled.where(~base_failed())
        .groupBy(F.col(language).alias("_language"))
        .agg(*(summed(name, size).alias(f"_{name}") for name, size in sizes.items()))
    )


def judge(profiled: DataFrame, language: str = "lang") -> DataFrame:
    """Add ``base_failed``, both distances (null if a text is too short) and ``kept``.

    ``profiled`` is read twice, so cut its lineage first.
    """
    known = broadcast_if_small(cut_lineage(references(profiled, language)))
    joined = profiled.join(known, F.col(language).eqNullSafe(F.col("_language")), "left")
    enough = lambda name, least: (_total(F.col(name)) >= least) & (_total(F.col(f"_{name}")) > 0)
    distance = lambda name, least: F.when(enough(name, least), jensen_shannon_distance(F.col(name), F.col(f"_{name}")))
    near = lambda name, most: F.coalesce(F.col(name) <= most, F.lit(True))
    most_words = MAX_WORD_DISTANCE + WORD_DISTANCE_NOISE / F.sqrt(F.greatest(_total(F.col("common")), F.lit(1.0)))
    return (
        joined.withColumn("base_failed", base_failed())
        .withColumn("char_distance", distance("chars", MIN_CHARS))
        .withColumn("word_distance", distance("common", MIN_COMPARED_WORDS))
        .withColumn("kept", ~F.col("base_failed") & near("char_distance", MAX_CHAR_DISTANCE) & near("word_distance", most_words))
        .drop("_language", "_chars", "_common", "chars", "common")
    )
