"""The published states of a store: one small JSON file for each commit.

A state says which folders hold the current tables. A commit becomes visible by
renaming one file, so readers see all of its changes or none. One job at a time
may write to a store; any number may read.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def open_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, in order; none if it does not exist."""
    files, path = open_path(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def latest(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """The number and state of the last commit; 0 and an empty state before the first."""
    names = [n for n in names_in(spark, folder) if n.endswith(".json")]
    if not names:
        return 0, {}
    files, path = open_path(spark, f"{folder}/{names[-1]}")
    stream = files.open(path)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(names[-1].removesuffix(".json")), json.loads(text)


def publish(spark: SparkSession, folder: str, number: int, state: dict) -> None:
    """Make ``state`` the commit ``number``, which must not exist yet."""
    files, path = open_path(spark, f"{folder}/{number:012d}.json")
    _, draft = open_path(spark, f"{folder}/{number:012d}.draft")
    stream = files.create(draft, True)
    try:
        stream.write(json.dumps(state, sort_keys=True).encode())
    finally:
        stream.close()
    if files.exists(path) or not files.rename(draft, path):
        raise RuntimeError(f"another job has published commit {number} of {folder}")
