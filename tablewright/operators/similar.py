"""Joining texts that differ by a few edits, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segments(text: str, max_edits: int) -> Column:
    """``text`` cut into ``max_edits`` + 1 parts of nearly equal length, as (size, part, segment)."""
    parts = max_edits + 1
    return F.expr(
        f"transform(sequence(0, {max_edits}), i -> struct(length({text}) AS size, i AS part, "
        f"substring({text}, length({text}) * i div {parts} + 1, "
        f"length({text}) * (i + 1) div {parts} - length({text}) * i div {parts}) AS segment))"
    )


def _places(text: str, max_edits: int) -> Column:
    """Where the segments of a text at most ``max_edits`` edits away from ``text`` may be found in it."""
    parts = max_edits + 1
    return F.expr(
        f"array_distinct(flatten(flatten(transform("
        f"sequence(greatest(0, length({text}) - {max_edits}), length({text}) + {max_edits}), size -> "
        f"transform(sequence(0, {max_edits}), i -> transform("
        f"filter(sequence(-{max_edits}, {max_edits}), d -> size * i div {parts} + d >= 0 "
        f"AND size * (i + 1) div {parts} + d <= length({text})), d -> struct(size, i AS part, "
        f"substring({text}, size * i div {parts} + d + 1, size * (i + 1) div {parts} - size * i div {parts}) "
        f"AS segment)))))))"
    )


def join_similar(left: DataFrame, right: DataFrame, text: str, on: str, max_edits: int, edits: str = "edits") -> DataFrame:
    """Pairs of rows equal in ``on`` whose texts are at most ``max_edits`` edits (code points) apart.

    Of ``max_edits`` + 1 segments of a text, that many edits leave one unchanged, and move it by no more
    places.  So rows are joined on the segments, and only what meets there is compared.  Texts should be
    distinct within ``on`` on both sides.  ``text`` of ``left`` and ``right`` become ``left_text`` and
    ``right_text``; their other columns must differ in name.  NULL matches nothing.
    """
    size = F.explode(_segments("left_text", max_edits)).alias("_at")
    a = left.withColumnRenamed(text, "left_text").select("*", size)
    b = right.withColumnRenamed(text, "right_text").select("*", F.explode(_places("right_text", max_edits)).alias("_at"))
    distance = F.levenshtein("left_text", "right_text", max_edits)
    near = a.join(b, [on, "_at"]).withColumn(edits, distance).where(F.col(edits) >= 0)
    return near.drop("_at").dropDuplicates([on, "left_text", "right_text"])
