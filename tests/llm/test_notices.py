"""License notices against plain searches. All texts are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from meterwise.llm import notices
from meterwise.llm.notices import Notice

RANDOM = random.Random(3)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_exact_notices_match_a_word_by_word_search(spark):
    parts = ["Under the", "MIT", "License", "apache-LICENSE,\n version", "2", "2.0", "CC", "BY-NC", "by", "nc", "é", "the", "𝒳", "K", "!"]
    texts = [None, "", "...", "cc by nc", "Released under the MIT License.", "cc by nc cc by nc", "xcc by nc"]
    texts += [" ".join(RANDOM.choices(parts, k=RANDOM.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, matches int")
    found = {r["id"]: r for r in notices.find_notices(docs).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        want = {(n.phrase, at) for n in notices.NOTICES for at in range(len(words)) if words[at : at + len(n.phrase.split())] == n.phrase.split()}
        exact = [m for m in found[i]["matches"] if m["errors"] == 0]
        assert found[i]["n_words"] == len(words) and {(m["phrase"], m["word"]) for m in exact} == want and len(exact) == len(want)
        assert all(" ".join(words_of(text[m["start"] : m["end"]])) == m["phrase"] for m in exact)


@pytest.mark.parametrize("notice", [n for n in notices.NOTICES if n.errors], ids=lambda n: n.label)
def test_notices_with_allowed_errors_are_found(notice):
    for _ in range(60):
        chars = list(notice.phrase)
        for _ in range(notice.errors):
            at = RANDOM.choice([i for i, c in enumerate(chars) if c.isalpha() and len(notice.phrase[:i].split(" ")[-1]) > 1])
            chars[at] = RANDOM.choice(["", "q", chars[at] + "q"])
        text = "before it " + "".join(chars) + " after it"
        (match,) = notices.search(text, [notice])["matches"]
        assert match["errors"] <= edits("".join(chars), notice.phrase) <= notice.errors
        assert edits(text[match["start"] : match["end"]], notice.phrase) == match["errors"]


def test_other_numbers_and_more_errors_are_not_found():
    label = lambda text: [m["label"] for m in notices.search(text, notices.NOTICES)["matches"]]
    assert label("GNU General Public Licence, version 3") == ["gpl-3"]
    assert label("the Apache License, Version 1.1") == [] and label("under the new bsd license") == []
    assert label("under the mit licence. All rights reserved") == ["mit", "all-rights-reserved"]


def test_overlapping_matches_count_once_and_long_texts_stay_fast():
    notice = Notice("n", "one two three four five")
    assert [m["word"] for m in notices.search("one one two three four five five", [notice])["matches"]] == [1]
    started = time.monotonic()
    assert notices.search("under the " * 20_000 + "under the mit license", notices.NOTICES)["matches"][-1]["word"] == 40_000
    assert time.monotonic() - started < 20


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, "cc by nc"), (1, "cc by nc")], "doc_id long, text string")
    found = notices.find_notices(docs)
    rows = found.select("n_words", notices.labels(found["matches"]).alias("labels")).collect()
    assert sorted(tuple(r) for r in rows) == [(0, ""), (3, "cc-by-nc"), (3, "cc-by-nc")]
    assert notices.find_notices(docs.limit(0)).count() == 0
