"""Personal data by seed patterns and bootstrapped contextual extraction.

Four kinds of entities have a form of their own: e-mail addresses, IP addresses,
payment card numbers and phone numbers. They are the seeds. Other identifiers
only show by the words around them ("passport no. X", "call X now"). To find
these, every word with digits is a candidate, and its context gives two lexical
patterns: the words before it, and the word before with the word after.

Patterns and the identifiers they surround form a bipartite graph. Rounds
carry scores over it until nothing new is found: a pattern scores by how many of its labelled words are of one
kind, an identifier by the patterns that found it. Labelled are the seeds, the
identifiers found in earlier rounds, and words that are known to be none: years,
dates, and numbers too long for a phone that fail the check digit of a card. Words
without a label count neither for a pattern nor against it. A pattern that enough
different identifiers support and that is sure enough marks all identifiers in its
context, and these support further patterns in the next round.

Everything runs as DataFrame operations. Only documents with candidates leave
rows in the graph, counts are combined before they are shuffled, and joins are
on patterns that were filtered first.

Spans are in code points with exclusive ends.

Defined cases: null text is empty and has no spans; repeated rows are each
returned and count once as support, since support counts different identifiers;
candidates that overlap a seed are dropped; ties between kinds go to the kind
listed first; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and the look-behinds keep each scan linear: a run that
# cannot match is not tried again from its second character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# A whole run of digits with single separators that holds 16 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A word with at least four digits, or digits grouped as in a number.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=(?:[A-Za-z_-]*+[0-9]){4})[A-Za-z0-9_-]++"
# Candidates that are no identifier: years and dates, and long numbers, as those that pass as cards are seeds.
NO_IDENTIFIER = r"^(?:(?:19|20)[0-9]{2}(?:[_-][01]?[0-9][_-][0-3]?[0-9])?|[0-9](?:[_-]?[0-9]){15}[0-9_-]*+)$"
NO_KIND = len(KINDS)

MIN_SUPPORT = 5
MIN_CONFIDENCE = 0.9
CONTEXT_CHARS = 60

# Beyond the end of any text.
_FAR = (1 << 31) - 1

SPAN = "struct<start:int,end:int,found:string,before:string,after:string>"


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with all before it, as in a running sum.

    Each step merges values twice as far apart as the one before, so an array of n values takes
    log2(n) passes. Growing an array one value at a time would copy it n times.
    """
    distances = F.filter(F.array(*(F.lit(1 << i) for i in range(31))), lambda d: d < F.size(values))

    def step(merged: Column, distance: Column) -> Column:
        return F.transform(merged, lambda v, i: F.when(i >= distance, merge(v, F.get(merged, i - distance))).otherwise(v))

    return F.aggregate(distances, values, step)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, with their positions and the text around them.

    The pieces between matches give the positions, as lengths add up.
    """

    def place(parts: Column) -> Column:
        pieces, found = parts["pieces"], parts["found"]
        lengths = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda before, match: F.length(before) + F.length(match))
        steps = F.arrays_zip(
            pieces.alias("before"), found.alias("found"), F.slice(pieces, 2, F.size(found)).alias("after"),
            running(lengths, lambda a, b: a + b).alias("end"),
        )
        spans = F.transform(F.slice(steps, 1, F.size(found)), lambda item: F.struct(
            (item["end"] - F.length(item["found"])).alias("start"), item["end"].alias("end"), item["found"].alias("found"),
            F.right(item["before"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(item["after"], F.lit(CONTEXT_CHARS)).alias("after"),
        ))
        return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return once(F.struct(F.split(text, pattern, -1).alias("pieces"), found.alias("found")), place)


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, in order.

    With all of them sorted by start, the greatest end before a span and the smallest start after it tell.
    """

    def mark(span: Column, other: bool) -> Column:
        own = F.when(F.lit(not other), span).alias("span")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(other).alias("other"), own)

    def free(ordered: Column) -> Column:
        ends = running(F.transform(ordered, lambda s: F.when(s["other"], s["end"]).otherwise(0)), F.greatest)
        starts = running(F.transform(F.reverse(ordered), lambda s: F.when(s["other"], s["start"]).otherwise(_FAR)), F.least)
        placed = F.arrays_zip(ordered.alias("at"), ends.alias("before"), F.reverse(starts).alias("after"))
        apart = F.filter(placed, lambda p: ~p["at"]["other"] & (p["before"] <= p["at"]["start"]) & (p["after"] >= p["at"]["end"]))
        return F.transform(apart, lambda p: p["at"]["span"])

    marked = F.concat(F.transform(spans, lambda s: mark(s, False)), F.transform(others, lambda s: mark(s, True)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), once(F.array_sort(marked), free)).otherwise(spans)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit holds: every second digit from the right counts double."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    values = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def seeds(text: Column) -> dict[str, Column]:
    """The spans of each kind that has a form of its own."""
    part = lambda p: F.regexp_replace(p, "^0+", "")
    small = lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255)
    none = F.array().cast(f"array<{SPAN}>")
    return {
        "email": F.when(text.contains("@"), matches(text, EMAIL)).otherwise(none),
        "ip": F.filter(matches(text, IP), lambda m: F.forall(F.split(m["found"], r"\."), small)),
        "card": F.filter(matches(text, CARD), lambda m: passes_luhn(_digits(m["found"]))),
        "phone": F.filter(
            F.when(text.contains("+"), matches(text, PHONE)).otherwise(none),
            lambda m: F.length(_digits(m["found"])).between(8, 15),
        ),
    }


def _patterns(span: Column) -> Column:
    """The lexical patterns around an identifier; an empty context gives none."""
    word = r"([^\s\p{Punct}]+)[\s\p{Punct}]*"
    before = F.lower(F.regexp_extract(span["before"], word + "$", 1))
    two = F.lower(F.regexp_replace(F.regexp_extract(span["before"], word + word + "$", 0), r"[\s\p{Punct}]+", " "))
    after = F.lower(F.regexp_extract(span["after"], r"^[\s\p{Punct}]*([^\s\p{Punct}]+)", 1))
    return F.filter(
        F.array(
            F.when(F.length(F.trim(two)) > 0, F.concat(F.trim(two), F.lit(" _"))),
            F.when((before != "") & (after != ""), F.concat(before, F.lit(" _ "), after)),
        ),
        lambda p: p.isNotNull(),
    )


def sure_patterns(edges: DataFrame) -> DataFrame:
    """Score the graph of ``(pattern, found, kind)`` and return ``(pattern, kind, confidence)``.

    ``kind`` is set for seeds, and ``NO_KIND`` for words known to be no identifier.
    In each round a pattern's confidence in a kind is the summed score of its
    identifiers of that kind over the number of its labelled words. An
    identifier that is no seed takes kind and score of the surest pattern that first
    finds it. The rounds end when no pattern finds a new one.
    """
    edges = edges.groupBy("pattern", "found").agg(F.min("kind").alias("kind"))
    # Whatever is learned, a pattern with fewer identifiers cannot get enough support.
    identifiers = F.count_if(F.col("kind").isNull() | (F.col("kind") < NO_KIND))
    usable = edges.groupBy("pattern").agg(identifiers.alias("most")).where(F.col("most") >= MIN_SUPPORT)
    edges = cut_lineage(edges.join(usable.select("pattern"), "pattern", "left_semi"))
    known = edges.where("kind is not null").select("pattern", "kind", F.lit(1.0).alias("score"))
    unknown = edges.where("kind is null").drop("kind")
    labelled = known
    while True:
        by_kind = labelled.groupBy("pattern", "kind").agg(F.sum("score").alias("score"), F.count("*").alias("support"))
        surest = F.max(F.when(F.col("kind") < NO_KIND, F.struct("score", (-F.col("kind")).alias("order"), "support", "kind")))
        confident = (
            by_kind.groupBy("pattern").agg(surest.alias("best"), F.sum("support").alias("size"))
            .select("pattern", "best.kind", (F.col("best.score") / F.col("size")).alias("confidence"), "best.support")
            .where((F.col("support") >= MIN_SUPPORT) & (F.col("confidence") >= MIN_CONFIDENCE))
        )
        confident = cut_lineage(confident)
        learned = (
            unknown.join(confident, "pattern")
            .groupBy("found").agg(F.min(F.struct((-F.col("confidence")).alias("order"), "kind", "confidence")).alias("best"))
            .select("found", "best.kind", F.col("best.confidence").alias("score"))
        )
        found = cut_lineage(unknown.join(learned, "found").select("pattern", "found", "kind", "score"))
        if found.isEmpty():
            break
        unknown = cut_lineage(unknown.join(found.select("found").distinct(), "found", "left_anti"))
        labelled = cut_lineage(labelled.union(found.select("pattern", "kind", "score")))
    return confident.select("pattern", "kind", "confidence")


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``base`` (seed spans) and ``learned`` (spans found by context).

    Both are arrays of ``(kind, start, end)``, ordered by kind and start.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    by_kind = F.array(*(F.struct(F.lit(i).alias("kind"), spans.alias("spans")) for i, spans in enumerate(seeds(text).values())))
    tagged = F.flatten(F.transform(by_kind, lambda k: F.transform(k["spans"], lambda s: F.struct(k["kind"].alias("kind"), s.alias("span")))))
    found = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("_text"), tagged.alias("seeds"),
        F.when(text.rlike("[0-9]"), matches(text, CANDIDATE)).otherwise(F.array().cast(f"array<{SPAN}>")).alias("candidates"),
    )
    found = cut_lineage(found.withColumn("candidates", apart_from(F.col("candidates"), F.transform("seeds", lambda s: s["span"]))))

    labelled = lambda c: F.struct(F.when(c["found"].rlike(NO_IDENTIFIER), NO_KIND).alias("kind"), c.alias("span"))
    occurrences = found.select(
        "id", "_text", F.explode(F.concat("seeds", F.transform("candidates", labelled))).alias("o")
    ).select("id", "_text", "o.kind", "o.span", F.explode(_patterns(F.col("o.span"))).alias("pattern"))
    sure = sure_patterns(occurrences.select("pattern", F.col("span.found").alias("found"), "kind"))
    learned = (
        occurrences.where("kind is null").drop("kind").join(sure, "pattern")
        .groupBy("id", "_text", "span.start", "span.end").agg(F.min(F.struct(-F.col("confidence"), "kind"))["kind"].alias("kind"))
        .groupBy(F.col("id").alias("_id"), F.col("_text").alias("_same"))
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_same"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.join(learned, same, "left").select(
        F.col("id").alias(id_col),
        F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["span"]["start"].alias("start"), s["span"]["end"].alias("end"))).alias("base"),
        F.coalesce("learned", none).alias("learned"),
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
