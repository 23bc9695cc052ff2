"""Periodic runs of words: stretches in which a passage follows itself at least three times over.

A document is cut into overlapping tiles, a set for each octave of periods, and every tile is solved on its
own.  What a tile finds are fragments of runs; those of one document and period are stitched together.

Words ``q`` apart are equal over at least ``2 * scale`` places in a run whose period ``q`` lies in the octave
from ``scale`` to twice that.  So a place that is a multiple of ``scale`` lies in it with ``scale`` equal words
to its right, and a tile around each such place misses nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import text_key
from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

# A run has at least so many words, and at least so many times its period.
MIN_WORDS = 24
MIN_PERIODS = 3
# The first octave takes all periods below twice this.
FIRST_SCALE = MIN_WORDS // MIN_PERIODS
# Rows of tiles that a task hands on at once hold about so many words.
BATCH_WORDS = 1 << 18


def word_codes(words: list[bytes]):
    """A number for each word, the same for equal words."""
    import numpy as np

    codes: dict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(codes.__getitem__, words), np.int32, len(words))


def tile_places(codes) -> Iterator[tuple[int, int]]:
    """(scale, place) of each tile that may hold a part of a run.

    ``scale`` words at ``place`` have to come again within the octave.  Fingerprints tell: they are equal
    for equal words, and the tile itself is compared word by word.
    """
    import numpy as np

    n = len(codes)
    if n < MIN_WORDS:
        return
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    prints = mixed ^ (mixed >> np.uint64(29))
    width, scale = 1, FIRST_SCALE
    while MIN_PERIODS * scale <= n:
        while width < scale:
            prints = prints[:-width] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + prints[width:]
            width *= 2
        places = prints[: n - 2 * scale + 1 : scale]
        later = np.zeros((len(places) + 1) * scale, np.uint64)
        later[: len(prints)] = prints[: len(later)]
        later = later.reshape(-1, scale)
        again = (later[1:] == places[:, None]).any(axis=1)
        if scale == FIRST_SCALE:
            again |= (later[:-1, 1:] == places[:, None]).any(axis=1)
        for k in np.flatnonzero(again):
            yield scale, int(k) * scale
        scale *= 2


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those from the start on."""
    n = len(words)
    z = [0] * n
    if n:
        z[0] = n
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def fragments(words: list[int], place: int, scale: int) -> list[tuple[int, int, int]]:
    """(period, start, end) of the parts of runs around ``place`` in the ``words`` of a tile.

    Words ``period`` after those from ``start`` to ``end`` are equal to them.  Only smallest periods count,
    and only parts that go on for ``scale`` words to the right of ``place``.
    """
    ahead = z_function(words[place : place + 4 * scale])
    found = []
    smallest = 1  # period of the first q words
    for q in range(1, min(2 * scale, len(ahead))):
        while smallest < q and smallest + ahead[smallest] < q:
            smallest += 1
        if ahead[q] >= scale and (q >= scale or scale == FIRST_SCALE) and (smallest == q or q % smallest):
            found.append(q)
    if not found:
        return []
    before = words[max(0, place - scale) : place][::-1]
    around = words[max(0, place - scale) : place + 2 * scale][::-1]
    back = z_function([*before, -1, *around])
    first = len(before) + 1 + len(around) - len(before)  # where ``before`` itself lies in ``around``
    return [(q, place - min(back[first - q], len(before)), place + ahead[q]) for q in found]


def _marked(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, mark, text, repeats) for every row: single spaces between words, and whether any tile is worth a look."""

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts, repeats = [], []
            for value in batch.column(2):
                words = (value.as_py() or b"").split()  # at ASCII white space
                texts.append(b" ".join(words))
                repeats.append(next(tile_places(word_codes(words)), None) is not None)
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.binary()), pa.array(repeats, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "mark", "text", "repeats"])

    kind = docs.schema[key].dataType.simpleString()
    slim = docs.select(F.col(key).alias("key"), text_key(F.col(text)).alias("mark"), F.col(text).cast("binary").alias("text"))
    return slim.mapInArrow(read, f"key {kind}, mark bigint, text binary, repeats boolean")


def _tiles(repeating: DataFrame) -> DataFrame:
    """(key, mark, scale, start, place, words) for each tile; ``start`` is the first word's number, ``place``
    counts from there."""

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ["key", "mark", "scale", "start", "place", "words"]
        for batch in batches:
            rows, held = [], 0

            def table():
                of, scales, starts, places, words = zip(*rows, strict=True)
                of = pa.array(of, pa.int64())
                numbers = [pa.array(c, pa.int64()) for c in (scales, starts, places)]
                lists = pa.array(words, pa.list_(pa.int32()))
                return pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), *numbers, lists], names)

            for k, value in enumerate(batch.column(2)):
                codes = word_codes(value.as_py().split())
                for scale, place in tile_places(codes):
                    start = max(0, place - scale)
                    words = codes[start : place + 4 * scale]
                    rows.append((k, scale, start, place - start, words))
                    held += len(words)
                    if held >= BATCH_WORDS:
                        yield table()
                        rows, held = [], 0
            if rows:
                yield table()

    kind = repeating.schema["key"].dataType.simpleString()
    return repeating.select("key", "mark", "text").mapInArrow(
        cut, f"key {kind}, mark bigint, scale bigint, start bigint, place bigint, words array<int>"
    )


def _solve(tiles: DataFrame) -> DataFrame:
    """(key, mark, period, start, end) of every fragment."""

    def solve(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            of, found = [], []
            for k, (scale, start, place, words) in enumerate(zip(*batch.columns[2:], strict=True)):
                start = start.as_py()
                for period, a, b in fragments(words.as_py(), place.as_py(), scale.as_py()):
                    of.append(k)
                    found.append((period, start + a, start + b))
            of = pa.array(of, pa.int64())
            numbers = [pa.array([f[c] for f in found], pa.int64()) for c in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of), batch.column(1).take(of), *numbers], ["key", "mark", "period", "start", "end"]
            )

    kind = tiles.schema["key"].dataType.simpleString()
    return tiles.mapInArrow(solve, f"key {kind}, mark bigint, period bigint, start bigint, end bigint")


def _stitch(parts: DataFrame) -> DataFrame:
    """(key, mark, start, length, period) of every run: fragments of one period that overlap or touch are one."""
    one = Window.partitionBy("key", "mark", "period").orderBy("start", "end")
    reached = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("start") > reached), F.col("start"))
    joined = parts.withColumn("begins", begins)
    joined = joined.withColumn("run", F.max("begins").over(one.rowsBetween(Window.unboundedPreceding, 0)))
    length = F.max("end") - F.col("run") + F.col("period")
    runs = joined.groupBy("key", "mark", "period", "run").agg(length.alias("length"))
    long = F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period"))
    return runs.where(long).select("key", "mark", F.col("run").alias("start"), "length", "period")


def collapse_runs(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, text) for every row of ``docs``.

    ``runs`` lists all runs as (start, length, period) in this order: stretches of at least 24 words and 3
    periods in which words ``period`` apart are equal, for the smallest such period, and which no neighbouring
    word extends.  Words are what ASCII white space separates, numbered from 0.  ``text`` holds the words that
    stay when every run keeps its first period only, with single spaces between them.

    A NULL or empty text has no runs and gives an empty text; an empty table gives no rows.  Repeated rows are
    read row by row.  Other columns are not read.
    """
    read = materialize(spark, _marked(docs, key, text), "run-texts")
    repeating = read.where("repeats")
    # Few documents have any tiles.  Dealt anew, those of a long document are solved in many tasks.
    tiles = _tiles(repeating).repartition("key", "mark", "scale", "start")
    runs = _stitch(_solve(tiles)).groupBy(F.col("key").alias("_key"), F.col("mark").alias("_mark")).agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")
    )
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("mark") == F.col("_mark"))
    none = F.expr("cast(array() AS array<struct<start: bigint, length: bigint, period: bigint>>)")
    found = repeating.join(runs, same, "left").select("key", F.coalesce("runs", none).alias("runs"), "text")

    def shorten(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            texts = []
            for runs_, value in zip(batch.column(1), batch.column(2), strict=True):
                words = np.array(value.as_py().split(b" "), object)
                stays = np.ones(len(words), bool)
                for run in runs_.as_py():
                    stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
                texts.append(b" ".join(words[stays]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], ["key", "runs", "text"])

    shortened = found.mapInArrow(shorten, found.schema)
    rest = read.where("NOT repeats").select("key", none.alias("runs"), "text")
    every = rest.unionByName(shortened)
    return every.select(F.col("key").alias(key), "runs", F.col("text").cast("string").alias(text))


# Length over period, compared without division; equal ones go to the earlier run.
_STRONGEST = """
aggregate({runs}, {runs}[0], (best, run) ->
  if(run.length * best.period > best.length * run.period, run, best))
"""


def strongest_run(runs: str = "runs") -> Column:
    """The run that repeats its period most often, from a list of :func:`collapse_runs`; NULL for an empty one."""
    return F.when(F.size(runs) > 0, F.expr(_STRONGEST.format(runs=runs)))
