"""Differences between sources against a plain version. All texts are made up."""

from __future__ import annotations

import collections
import random
import re

import pytest

from meterwise.llm import divergence

RANDOM = random.Random(11)
WORDS = ["Alpha", "beta", "Gamma9delta", "é", "É", "語", "x", "rare", "don't", "ﬁ", "𝒳", "Ωmega", "z" * 30]


def plain_version(rows, min_documents, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
            for lang, source, text in rows]
    result = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = collections.Counter(w for *_, words in own for w in set(words))
        kept = [w for w, n in held.items() if n >= min_documents]
        counts = {s: collections.Counter() for s in {d[1] for d in own}}
        for _, source, words in own:
            counts[source].update(w for w in words if w in set(kept))
        total = sum(counts.values(), collections.Counter())
        share = lambda c, w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept))
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for s, c in counts.items():
            pairs = [(-sum(differ(share(c, w), share(d, w)) for w in kept), t.encode()) for t, d in counts.items() if t != s]
            terms = [(-differ(share(c, w), share(total, w)), w.encode()) for w in kept if c[w] and share(c, w) > share(total, w)]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                result += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    made = []
    for _ in range(400):
        lang, source = RANDOM.choice(["en", "en", "de", None]), RANDOM.choice(["a", "a", "a", "b", "Ü", "", None])
        made.append((lang, source, RANDOM.choice(["", " ", "\n"]).join(RANDOM.choices(WORDS[: RANDOM.randint(3, 13)], k=RANDOM.randint(0, 30)))))
    return made + [("fr", "a", "alone"), ("fr", "b", None), ("it", "a", None), ("en", "empty", "12 !"), *[("en", "a", "same text")] * 12]


@pytest.mark.parametrize("block,shard", [(divergence.BLOCK_POSTINGS, divergence.SHARD_BYTES), (5, 300)])
def test_differences_match_a_plain_version(spark, rows, block, shard):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n_terms int").repartition(3)
    found = divergence.compare_sources(docs, min_documents=10, top_terms=4, block_postings=block, shard_bytes=shard)
    assert sorted(map(tuple, found.collect())) == plain_version(rows, 10, 4)


def test_an_empty_table_gives_an_empty_result(spark):
    assert divergence.compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
