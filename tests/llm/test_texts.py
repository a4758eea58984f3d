"""Operations on texts, against plain versions over small made-up rows."""

from __future__ import annotations

import collections
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from meterwise.llm import (
    bloom_lm,
    html_blocks,
    identifiers,
    language_profile,
    phrase_index,
    preferences,
    repeated_windows,
    simhash,
)
from meterwise.session import cut_lineage

RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyzé", k=RANDOM.randint(2, 9))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, one long text, repetition, and empty rows."""
    passage, base = prose(60), prose(120)
    rows = [prose(50), base, base, base.replace(" ", "\n", 3), base[:300] + "changed" + base[300:], None, "", " \t\n ", "one",
            prose(20) + "\n" + passage + "\n" + prose(20), passage + " " + prose(5), "ab " * 400, prose(9000), "x" * 500, "x" * 199]
    rows += [prose(RANDOM.randint(1, 80)) for _ in range(20)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "lang", 1.0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words double")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_repeated_windows_match_a_plain_count(docs, texts):
    seen = collections.Counter()
    for text in texts.values():
        raw = (text or "").encode()
        seen.update(raw[i : i + 200] for i in range(len(raw) - 199))
    found = {r["id"]: r for r in repeated_windows.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 199):
            if seen[raw[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        assert bytes(found[i]["kept"]) == bytes(c for c, g in zip(raw, gone) if not g)
        assert found[i]["n_removed"] == sum(gone)


def test_phrases_match_a_plain_search(spark, docs, texts):
    sample = texts[12].split()
    # Items made up for the test: a phrase, one with a word swapped, a short one, an absent one, none.
    near = sample[100:112]
    near[5], near[6] = near[6], near[5]
    items = {1: " ".join(sample[40:55]).replace("a", "A"), 2: " ".join(near), 3: "one", 4: "never seen words", 5: None}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    found = {r["id"]: r for r in phrase_index.search(phrase_index.build_index(docs), table).collect()}
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for item, phrase in items.items():
            phrase = words(phrase)
            size = min(10, len(phrase))
            for a in range(len(phrase) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == phrase[a : a + size]:
                        hit.update(range(b, b + size))
                        names.add(str(item))
        assert (found[i]["n_words"], found[i]["n_hit"]) == (len(own), len(hit))
        assert {m["item"] for m in found[i]["matches"] if m["exact"]} == names
    assert {m["item"] for m in found[12]["matches"]} >= {"1", "2"}
    assert phrase_index.search(phrase_index.build_index(empty(spark)), table).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, spark):
    prints = cut_lineage(docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("fp")))
    grouped = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in simhash.group_near_duplicates(prints).collect()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (grouped[a][0] ^ grouped[b][0]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: c for i, (_, c) in grouped.items()} == root
    assert grouped[5][0] == grouped[7][0] == 0


def test_links_find_every_pair_within_three_bits(spark):
    base = RANDOM.getrandbits(63)
    values = {base ^ sum(1 << b for b in RANDOM.sample(range(63), k)) for k in range(6) for _ in range(40)}
    found = {(r["a"], r["b"]) for r in simhash.links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}


def test_scores_use_exact_word_counts_and_prefer_known_text(spark, docs, texts):
    model = bloom_lm.fit(docs)
    rows = {r["doc_id"]: r for r in bloom_lm.score(docs.select("doc_id", "text"), model).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    counts = collections.Counter(w for own in tokens.values() for w in own)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert all(rows[i]["n_tokens"] == rows[i]["n_known"] == len(own) for i, own in tokens.items())
    assert rows[1]["score"] > rows[1]["base_score"]
    assert bloom_lm.score(empty(spark), bloom_lm.fit(empty(spark))).count() == 0


def test_filter_never_forgets_a_count():
    import numpy as np

    keys = np.random.RandomState(1).randint(0, 2**62, 5000).astype(np.uint64)
    counts = np.random.RandomState(2).randint(2, 600, 5000)
    packed = bloom_lm.build_filter(keys, counts)
    assert (bloom_lm.probe_counts(keys, packed) >= 2 ** np.floor(np.log2(counts))).all()
    others = np.random.RandomState(3).randint(0, 2**62, 20000).astype(np.uint64)
    assert (bloom_lm.probe_counts(others, packed) > 0).mean() < 0.01


def test_filter_holds_pairs_seen_once(spark):
    import numpy as np

    keys = np.random.RandomState(4).randint(0, 2**62, 5000).astype(np.uint64)
    counts = bloom_lm.probe_counts(keys, bloom_lm.build_filter(keys, np.ones(5000, dtype=np.int64)))
    assert (counts >= 1).all() and (counts == 1).mean() > 0.98
    once = spark.createDataFrame([(1, "one two three four"), (2, "four two one three")], "doc_id long, text string")
    seen, mixed = sorted(bloom_lm.score(once, bloom_lm.fit(once.where("doc_id = 1"))).collect())
    assert seen["base_score"] == pytest.approx(mixed["base_score"]) and seen["score"] > mixed["score"] + 1


def test_profiles_reject_odd_text_and_keep_prose(spark):
    plain = "the river and the town of that time was in the valley , and it is for you to see as it was on that day with them "
    rows = [(i, "en", f"{plain} word{i} " + " ".join(RANDOM.sample(plain.split(), 24)) + " " + prose(40)) for i in range(20)]
    rows += [(100, "en", re.sub(r"\b", "#$", prose(80))), (101, None, None), (102, "en", "short"), (103, "en", (plain[:60] + "\n") * 12)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r["doc_id"]: r for r in language_profile.judge(cut_lineage(language_profile.profile(table))).collect()}
    assert all(found[i]["kept"] for i in range(20))
    assert not any(found[i]["kept"] for i in (100, 101, 102, 103))
    assert not found[100]["base_failed"] and found[103]["n_dup_lines"] == 11


def test_long_texts_without_common_words_are_rejected(spark):
    usual = "the of and in is that to it for was on are with as be at by this from an".split()
    mixed = lambda n: " ".join(w for pair in zip(RANDOM.choices(usual, k=n), RANDOM.choices(VOCABULARY, k=n)) for w in pair)
    rare = [w for w in VOCABULARY if w not in language_profile.COMMON_WORDS]
    rows = [(i, "en", mixed(30 + 20 * i)) for i in range(30)] + [(100 + i, "en", " ".join(RANDOM.choices(rare, k=200 + 300 * i))) for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r["doc_id"]: r for r in language_profile.judge(cut_lineage(language_profile.profile(table))).collect()}
    assert all(found[i]["kept"] for i in range(30))
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i in (100, 101, 102))


def test_seed_patterns_and_context_find_identifiers(spark):
    # Addresses and numbers made up for the test.
    rows = [(i, f"note {i} please dial +1 (555) 010-{1000 + i} today or write") for i in range(12)]
    rows += [(50, "é please dial 5550199887 today"), (51, "a@b.c_d@e.fr 1.2.3.4.5.6.7.8 999.1.1.1 x 4111 1111-1111 1111"), (52, None), (53, "1" * 5000 + "@")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in identifiers.find_identifiers(table).collect()}
    named = lambda spans: [(identifiers.KINDS[s["kind"]], s["start"], s["end"]) for s in spans]
    assert named(found[0]["base"]) == [("phone", 19, 36)]
    assert named(found[50]["learned"]) == [("phone", 14, 24)]
    assert named(found[51]["base"]) == [("email", 0, 5), ("email", 5, 12), ("ip", 13, 20), ("ip", 21, 28), ("card", 41, 60)]
    assert found[52]["base"] == found[53]["base"] == []


def test_identifiers_found_by_context_lead_to_further_contexts(spark):
    # Numbers made up for the test.
    rows = [(i, f"note {i} please dial +1 (555) 010-{1000 + i} today or write") for i in range(12)]
    rows += [(100 + i, f"é please dial 55501998{10 + i} today") for i in range(30)]
    rows += [(200 + i, f"her desk line 55501998{10 + i} rings") for i in range(8)] + [(300, "her desk line 5550177001 rings")]
    # As many phone numbers as years: no sign of either.
    rows += [(400 + i, f"born before +1 (555) 020-{1000 + i} x") for i in range(9)] + [(500 + i, f"born before {1950 + i} y") for i in range(9)]
    rows += [(600, "born before 5550166001 z")]
    found = {r["doc_id"]: r["learned"] for r in identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    named = lambda i: [(identifiers.KINDS[s["kind"]], s["start"], s["end"]) for s in found[i]]
    assert all(named(100 + i) == [("phone", 14, 24)] for i in range(30))
    assert all(named(i) == [("phone", 14, 24)] for i in (*range(200, 208), 300))
    assert not any(found[i] for i in (*range(400, 409), *range(500, 509), 600))


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A&amp;B</h1><p>First  long&nbsp;paragraph with <a href="x">a link</a> and words.<p>To.
    <aside>Related things to read</aside><p>Last.</article>
    <section id="comments"><p>I disagree with all of this, said a reader at length.</p></section>
    <form>Your name</form><footer>&copy; Site</footer>"""
    tree = html_blocks.default_tree()
    assert html_blocks.main_text_of(page, tree) == "A&B\nFirst long paragraph with a link and words.\nTo.\nLast."
    assert html_blocks.main_text_of(None, tree) == html_blocks.main_text_of("<p></p>", tree) == ""
    x, y = html_blocks.labelled_blocks()
    assert (html_blocks.classify(tree, x) == y).mean() > 0.95


@pytest.mark.parametrize("around", ['<body class="has-sidebar">', '<body><div id="page" class="sidebar-left">', '<body class="single-post"><form id="login">'])
def test_names_around_the_article_do_not_empty_the_page(around):
    article = "<h1>A title</h1></header><p>" + "Many words of text. " * 12 + "<p>" + "More words of it. " * 9
    comments = '<article class="comment-body"><p>' + "I disagree with all of this. " * 5 + "</article></section>"
    page = f'{around}<header>Site</header><article><header class="entry-header">{article}</article><section id="comments">{comments}'
    kept = html_blocks.main_text_of(page, html_blocks.default_tree())
    assert kept.startswith("A title\nMany words") and "More words" in kept and "disagree" not in kept


def test_preferences_share_one_prompt(spark):
    # Chat turns made up for the test.
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", None)
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask, good]), (3, None, []), (4, [ask, good], [ask, good])]
    turns = preferences.TURNS
    table = spark.createDataFrame(rows, f"pair int, chosen {turns}, rejected {turns}")
    found = {r["pair"]: r for r in preferences.format_pairs(table).collect()}
    assert found[1]["prompt"] == "<|user|>\nWhy?<|end|>\n" and found[1]["prompt_turns"] == 1
    text, (span,) = found[1]["chosen_text"], found[1]["chosen_spans"]
    assert text[span["start"] : span["end"]] == "Because.<|end|>\n"
    assert found[2]["chosen_text"] == "" and found[4]["rejected_text"] == "" and found[3]["prompt"] == ""


def test_texts_full_of_numbers_are_searched_in_linear_time(spark):
    seconds = []
    for numbers in (20_000, 80_000):
        # Made-up numbers: every second one has the form of a phone number.
        text = ", ".join(f"{'+' * (i % 2)}{10_000_000 + i}" for i in range(numbers))
        started = time.monotonic()
        found = identifiers.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        seconds.append(time.monotonic() - started)
        assert len(found["base"]) == numbers // 2 and found["base"][-1]["end"] == len(text)
    assert seconds[1] < 30


@pytest.mark.parametrize("page,text", [
    ("<article><p title=it's>First.</p><p>It's second.</p></article>", "First.\nIt's second."),
    ("<article><p>The sum <math><mi>x</mi> + 1</math> is odd.</p></article>", "The sum x + 1 is odd."),
    ('<article><div class="share-price">It closed at 12.</div><div class="share-buttons">Post</div></article>', "It closed at 12."),
    ("<article><p>Said.</p></article><!-- never > closed", "Said."),
    ("<article><p>1 < 2 and so on", "1 < 2 and so on"),
])
def test_article_text_is_not_lost_to_odd_markup(page, text):
    assert html_blocks.main_text_of(page, html_blocks.default_tree()) == text


@pytest.mark.parametrize("part", ["<a ", '<a x="', "<a x='>", "<div>", "</p><div></span>", "<main>", "<!-", "<!--", "<p =", "<nav><article>", "&#x", "<script>"])
def test_broken_pages_take_linear_time(part):
    started = time.monotonic()
    html_blocks.main_text_of("<body>" + part * (1_000_000 // len(part)) + ">", html_blocks.default_tree())
    assert time.monotonic() - started < 15
