"""Preference pairs for training on human or model judgements.

A pair holds two conversations, one chosen and one rejected, that begin alike.
Their longest common prefix of whole turns becomes the prompt and is rendered
once. What follows in each is its completion. A completion is trained only on
what the assistant says, so each comes with the spans that count; everything
else in it (later user turns, role markers) is masked.

Defined cases: a null role or text reads as empty; if one conversation is a
prefix of the other, its completion is empty; two equal conversations have two
empty completions; a null conversation has no turns; turns that share a number
are ordered by role and text; repeated pairs are each returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
TRAINED_ROLE = "assistant"
END_OF_TURN = "<|end|>\n"


def conversation_turns(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation, with its turns in order."""
    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct("turn", clean("role").alias("role"), clean("text").alias("text"))))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return table.groupBy(id_col).agg(turns.alias("turns"))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns the two conversations share from the start."""
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(F.size(differs)).cast("int")


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_opening(turn), turn["text"], F.lit(END_OF_TURN))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def trained_spans(turns: Column) -> Column:
    """Where the assistant's words and their end marks stand in the rendered turns, in code points."""
    ends = lambda i: F.aggregate(F.slice(turns, 1, i), F.lit(0), lambda n, t: n + F.length(_rendered(t)))
    spans = F.transform(
        turns,
        lambda t, i: F.when(
            t["role"] == TRAINED_ROLE,
            F.struct((ends(i) + F.length(_opening(t))).alias("start"), ends(i + 1).alias("end")),
        ),
    )
    return F.filter(spans, lambda s: s.isNotNull())


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two columns of turns by the prompt, both completions and their trained spans."""
    kept = [c for c in pairs.columns if c not in (chosen, rejected)]
    turns = lambda c: F.transform(
        F.coalesce(F.col(c), F.array().cast(TURNS)),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    split = pairs.select(*kept, turns(chosen).alias("_a"), turns(rejected).alias("_b"))
    split = split.withColumn("prompt_turns", common_turns(F.col("_a"), F.col("_b")))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    return split.select(
        *kept, "prompt_turns", render(F.slice("_a", 1, F.col("prompt_turns"))).alias("prompt"),
        render(rest("_a")).alias("chosen_text"), trained_spans(rest("_a")).alias("chosen_spans"),
        render(rest("_b")).alias("rejected_text"), trained_spans(rest("_b")).alias("rejected_spans"),
    )
