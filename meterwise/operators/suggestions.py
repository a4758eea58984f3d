"""Which registered code was an unknown header probably meant to be?

Two codes are at most one edit apart only if they share a form: the code itself, or the
code with one character left out. An index of these forms finds all near codes with one
join, and only the pairs it finds are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EDITS = 1


def plain_code(code: Column) -> Column:
    """A code without outer white space and with ASCII letters in lower case."""
    trimmed = F.regexp_replace(code, r"(?U)^\s+|\s+$", "")
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shortened_forms(code: Column) -> Column:
    """The code itself and the code without each one of its characters."""
    place = F.filter(F.sequence(F.lit(0), F.length(code)), lambda i: i <= F.length(code))
    return F.array_distinct(F.transform(place, lambda i: F.when(i == 0, code).otherwise(
        F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))))))


def suggest_tags(unknown: DataFrame, tags: DataFrame) -> DataFrame:
    """For each distinct unknown ``tag_code``, the registered tags with the fewest edits, if at most one.

    Equally near tags each give a row. ``headers`` counts the rows of ``unknown`` with that code.
    """
    codes = unknown.groupBy("tag_code").agg(F.count("*").alias("headers")).withColumn("plain", plain_code(F.col("tag_code")))
    registered = tags.select("tag_id", F.col("tag_code").alias("suggested_code"), plain_code(F.col("tag_code")).alias("registered"))
    forms = registered.withColumn("form", F.explode(shortened_forms(F.col("registered"))))
    near = (
        codes.select("tag_code", "plain", F.explode(shortened_forms(F.col("plain"))).alias("form"))
        .join(forms, "form")
        .withColumn("edits", F.levenshtein("plain", "registered"))
        .where(F.col("edits") <= MAX_EDITS)
        .select("tag_code", "tag_id", "suggested_code", "edits")
        .distinct()
        .withColumn("fewest", F.min("edits").over(Window.partitionBy("tag_code")))
        .where("edits = fewest")
    )
    return codes.join(near, "tag_code", "left").select("tag_code", "tag_id", "suggested_code", "edits", "headers")
