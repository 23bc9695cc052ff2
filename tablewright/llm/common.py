"""Helpers the corpus operators share: word rules, blocks of large groups, state kept by Python workers."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.shipping import ship_by_value

ship_by_value(__name__)

# A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df`` at most, picked by a hash of ``key``; all of them if there are no more."""
    share = min(1.0, limit / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))


def text_key(text: Column) -> Column:
    """64-bit fingerprint that tells apart rows sharing an id but not their text (never NULL)."""
    return F.xxhash64(text)


def worker_store(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process.

    Spark reuses workers between tasks, but functions pickled by value get fresh globals each time;
    caches and loaded models belong here.
    """
    module = sys.modules.setdefault("_tablewright_worker_store", types.ModuleType("_tablewright_worker_store"))
    return module.__dict__.setdefault(name, {})


def whole_groups(batches: Iterator, keys: list[str]) -> Iterator:
    """Join sorted Arrow batches into tables that never end within a group of equal ``keys``."""
    import pyarrow as pa

    rest: list = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)) for k in keys]
        last = [c[-1] for c in columns]
        start = batch.num_rows - 1
        while start and all(c[start - 1] == value for c, value in zip(columns, last, strict=True)):
            start -= 1
        if start == 0 and rest and all(rest[-1][k][-1] == value for k, value in zip(keys, last, strict=True)):
            rest.append(batch)
            continue
        if start or rest:
            yield pa.Table.from_batches([*rest, batch.slice(0, start)]).combine_chunks()
        rest = [batch.slice(start)]
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def in_blocks(members: DataFrame, node: str, size: str, block: int) -> DataFrame:
    """Spread large groups over tasks that together see every pair of members.

    A group of ``size`` rows is cut into blocks of about ``block`` rows by a hash of ``node``.  Each row goes
    to the tasks (``low``, ``high``) of its own ``part`` and every other one; where they differ, only pairs
    between the two are left to compare.
    """
    parts = F.ceil(F.col(size) / block)
    dealt = members.withColumns({"_parts": parts, "part": F.pmod(F.xxhash64(node), parts)}).drop(size)
    dealt = dealt.withColumn("_other", F.explode(F.expr("sequence(0L, _parts - 1)")))
    return dealt.withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")}).drop("_parts", "_other")
