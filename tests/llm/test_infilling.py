"""Fill-in-the-middle texts against a plain version with regular expressions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from meterwise.llm import infilling

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+"}
RANDOM = random.Random(5)
TEXTS = [None, "", " ", "\n\n", "a", " a", "a ", "é\tüß 語 ", "one\ntwo\n", "x y z", "𝒳 𝒴𝒴\x0b", "has <S> inside", "a" * 700, "w " * 70_000, "<", "< P > <", "<P", "S> <M"]
TEXTS += ["".join(RANDOM.choices("ab é語. \n\t𝒳<", k=RANDOM.randint(1, 200))) for _ in range(300)]


def plain_version(key, text):
    text = text or ""
    h = [int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(UNITS["word"], text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    return (len(units), "spm", p, m, f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else (len(units), "psm", p, m, f"<P>{p}<S>{s}<M>{m}")


def test_infilled_texts_match_a_plain_version(spark):
    rows = [*enumerate(TEXTS), (1, ""), (3, "\n\n")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int")
    filled = infilling.infill(docs)
    found = filled.select("*", infilling.restore(filled["output"], filled["form"]).alias("again")).collect()
    assert sorted((r["id"], r["n"], r["form"], r["prefix"] or "", r["middle"] or "", r["output"]) for r in found) == sorted(
        (i, n, form, p or "", m or "", out) for i, t in rows for n, form, p, m, out in [plain_version(i, t)])
    assert all(r["again"] == r["text"] for r in found) and {r["form"] for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", UNITS)
def test_every_border_can_be_found(unit):
    texts = [t or "" for t in TEXTS]
    for draw in range(8):
        counts, (places,) = infilling.place_cuts(pa.array(texts), [np.full(len(texts), draw)], unit)
        for text, n, place in zip(texts, counts, places):
            units = re.findall(UNITS[unit], text)
            assert n == len(units) and place == len("".join(units[: draw % (n + 1)]))


def test_sentences_end_with_their_last_word():
    counts, (places,) = infilling.place_cuts(pa.array(["One. Two 2.5 and so! on", "No end"]), [np.array([2, 1])], "sentence")
    assert counts.tolist() == [3, 1] and places.tolist() == [20, 6]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (None, "a b")], "doc_id long, text string")
    assert infilling.infill(docs).count() == 3
    assert infilling.infill(docs.limit(0)).count() == 0
