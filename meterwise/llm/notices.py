"""Short license notices in texts, found in spite of small errors.

Texts are compared by their words: runs of letters, digits and characters beyond ASCII, in
lower case. A notice may stand in a text with up to k characters changed, added or left
out. Cut into k + 1 pieces, it then keeps at least one piece unharmed, as k errors cannot
reach all of them. So the pieces are searched as they are, which is fast, and only where one
occurs does the ``regex`` library match the whole notice with at most k errors.

Numbers must be right whatever the errors: version 2 of a license is not version 3.

Defined cases: a null text is empty and has no words; repeated rows are each returned;
of overlapping matches of one notice, the one with the fewest errors counts, then the first,
but exact ones are all kept; long texts are searched whole, and take a few times their length
in memory; an empty table gives an empty one. Columns besides key and text are not carried
over, so their names cannot clash.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12

WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lower-case letters and digits stay, capitals become small, and other ASCII becomes a space.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words that shows a license."""

    label: str
    phrase: str

    @property
    def errors(self) -> int:
        return len(self.phrase) // CHARS_PER_ERROR

    @cached_property
    def pieces(self) -> list[tuple[int, str]]:
        """One piece more than there may be errors, each with its place in the phrase."""
        if not self.errors:
            return [(-1, f" {self.phrase} ")]
        cuts = [len(self.phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<= )(?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.errors}}}(?= )")

    @cached_property
    def numbers(self) -> list[str]:
        return regex.findall("[0-9]+", self.phrase)


NOTICES = [
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("unlicense", "free and unencumbered software released into the public domain"),
    Notice("all-rights-reserved", "all rights reserved"),
]

MATCH = "struct<label:string,phrase:string,start:int,end:int,word:long,errors:int,score:double>"
FOUND = f"struct<n_words:long,matches:array<{MATCH}>>"


def fold(text: str) -> tuple[str, int]:
    """The words of a text in lower case with a space around each, and their number."""
    words = text.encode().translate(FOLD).split()
    return f" {b' '.join(words).decode()} ", len(words)


def search_notice(folded: str, notice: Notice) -> list[tuple[int, int, int]]:
    """``(start, end, errors)`` of a notice in folded text, in order of place."""
    starts = set()
    for offset, piece in notice.pieces:
        at = folded.find(piece)
        while at >= 0:
            starts.add(at - offset)
            at = folded.find(piece, at + 1)
    exact, near = [], set()
    for start in sorted(starts):
        end = start + len(notice.phrase)
        if start > 0 and folded.startswith(notice.phrase, start) and folded[start - 1] == folded[end] == " ":
            exact.append((start, end, 0))
            continue
        # An error before the unharmed piece moves the start by one character.
        low, high = max(start - notice.errors, 1), end + notice.errors + 1
        match = notice.pattern.search(folded, low, high) if notice.errors else None
        if match and regex.findall("[0-9]+", match[0]) == notice.numbers:
            near.add((*match.span(), sum(match.fuzzy_counts)))
    kept = exact
    for start, end, errors in sorted(near, key=lambda m: (m[2], m[0])):
        at = bisect_left(kept, (start, end, 0))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
            kept.insert(at, (start, end, errors))
    return kept


def search(text: str, notices: list[Notice]) -> dict:
    """The number of words of a text and its notices, with their places in characters and words."""
    folded, n_words = fold(text)
    found = sorted((*match, notice.label, notice.phrase) for notice in notices for match in search_notice(folded, notice))
    placed, spaces, counted = [], 0, 0
    for start, end, *_ in found:
        spaces += folded.count(" ", counted, start)
        counted = start
        placed.append((spaces - 1, spaces - 1 + folded.count(" ", start, end)))
    wanted = {word for ends in placed for word in ends}
    words = enumerate(islice(WORD.finditer(text), max(wanted, default=-1) + 1))
    spans = {i: word.span() for i, word in words if i in wanted}
    matches = [
        {"label": label, "phrase": phrase, "start": spans[first][0], "end": spans[last][1], "word": first, "errors": errors,
         "score": 1 - errors / len(phrase)}
        for (*_, errors, label, phrase), (first, last) in zip(found, placed)
    ]
    return {"n_words": n_words, "matches": matches}


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[Notice] = NOTICES) -> DataFrame:
    """One row per document: ``id, n_words, matches``.

    A match has the label and phrase of its notice, its first and last character (end
    exclusive), its first word, the number of errors, and a score from 0 to 1 that falls with
    the share of wrong characters.
    """

    @F.arrow_udf(FOUND)
    def scan(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {"label": pa.string(), "phrase": pa.string(), "start": pa.int32(), "end": pa.int32(), "word": pa.int64(),
                  "errors": pa.int32(), "score": pa.float64()}
        kind = pa.struct({"n_words": pa.int64(), "matches": pa.list_(pa.struct(fields))})
        for part in parts:
            yield pa.array([search(text.as_py() or "", notices) for text in part], kind)

    return docs.select(F.col(id_col).alias("id"), scan(F.col(text_col)).alias("found")).select("id", "found.*")


def labels(matches: Column) -> Column:
    """The distinct labels of matches in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
