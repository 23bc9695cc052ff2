"""Packing documents into as few training sequences as possible, by bin completion.

How documents fit together depends only on their lengths, and there are no more lengths than tokens in a
sequence.  So the search runs on the number of pieces of each length, a table that stays small however many
documents there are, and Spark deals the pieces to the places found.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import by_bytes, piece_encoder, ship_tokenizer
from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

CAPACITY = 2048
END_ID = 0
# Effort of the search: looks at one filling's items, fillings kept for each largest piece, fillings tried in all.
FILLING_STEPS = 150
FILLINGS = 2
TRIED = 3_000
# Pieces of one length are numbered in so many parts.
PARTS = 256

Filling = tuple[int, ...]


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Longest pieces first, each into the fullest sequence that has room; equal ones together."""
    rooms: dict[int, Counter[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in rooms if r >= length), default=capacity)
            if room == capacity:
                each = min(capacity // length, left)
                filling, n = (), left // each
            else:
                filling, available = next(iter(rooms[room].items()))
                each = min(room // length, left)
                n = min(available, left // each)
                rooms[room][filling] -= n
                if not rooms[room][filling]:
                    del rooms[room][filling]
                if not rooms[room]:
                    del rooms[room]
            rooms.setdefault(room - each * length, Counter())[filling + (length,) * each] += n
            left -= n * each
    return sum(rooms.values(), Counter())


def fillings(counts: dict[int, int], lengths: list[int], room: int, most_waste: int) -> list[Filling]:
    """The best undominated ways to fill ``room`` from ``counts``, least waste first.

    ``lengths`` are the available ones, ascending.  A filling is dominated if one longer piece could take
    the place of one or two of its pieces: what that frees packs at least as well.
    """
    found: list[tuple[int, int, Filling]] = []
    steps = 0
    stack: list[tuple[int, int, Filling]] = [(room, len(lengths), ())]
    while stack and steps < FILLING_STEPS:
        steps += 1
        left, below, chosen = stack.pop()
        k = min(below, bisect_right(lengths, left))
        if k == 0 or left == 0:
            if left <= most_waste and not _dominated(chosen, left, lengths):
                found.append((left, len(chosen), chosen))
                if sum(f[0] == 0 for f in found) >= FILLINGS:
                    break
            continue
        length = lengths[k - 1]
        stack.append((left, k - 1, chosen))
        if chosen.count(length) < counts[length]:
            stack.append((left - length, k, (*chosen, length)))
    found.sort()
    return [f for _, _, f in found[:FILLINGS]]


def _dominated(chosen: Filling, waste: int, lengths: list[int]) -> bool:
    if not waste:
        return False
    sums = {(x, x + 1) for x in chosen} | {(x + y, x + y) for x, y in combinations(chosen, 2)}
    return any(bisect_left(lengths, low) < bisect_right(lengths, total + waste) for total, low in sums)


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can undercut.

    For any ``small`` up to half a sequence, pieces longer than half each need a sequence, and those from
    ``small`` up to half can only go to what the longer ones leave.
    """
    half = capacity // 2
    number, tokens = [0] * (capacity + 1), [0] * (capacity + 1)  # of the pieces longer than each length
    for x in range(capacity, 0, -1):
        number[x - 1] = number[x] + counts.get(x, 0)
        tokens[x - 1] = tokens[x] + x * counts.get(x, 0)
    best = number[half]
    for small in (x for x in counts if 0 < x <= half):
        alone = number[capacity - small]
        room = capacity * (number[half] - alone) - (tokens[half] - tokens[capacity - small])
        rest = tokens[small - 1] - tokens[half]
        best = max(best, number[half] + max(0, -(-(rest - room) // capacity)))
    return max(best, -(-tokens[0] // capacity))


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> Counter[Filling]:
    """Fillings that use up ``counts`` (length: number of pieces), and how often each is used.

    Branch and bound: the largest piece left gets one of its best fillings, as many times as the pieces
    allow.  A branch ends once it wastes more than a better solution may.  The best-fit solution is the
    first to beat, and the search ends when no solution can have fewer sequences.
    """
    best = best_fit(counts, capacity)
    fewest = fewest_sequences(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    left = {length: n for length, n in counts.items() if n}
    used: list[tuple[Filling, int]] = []
    waste = 0

    def options() -> list[Filling]:
        largest = max(left)
        others = left | {largest: left[largest] - 1}
        lengths = sorted(x for x, n in others.items() if n)
        most_waste = (best.total() - 1) * capacity - total - waste
        return [(largest, *f) for f in reversed(fillings(others, lengths, capacity - largest, most_waste))]

    def take(filling: Filling, times: int) -> int:
        """Use ``filling``, or give it back with negative ``times``; returns what that wastes."""
        for length in filling:
            left[length] = left.get(length, 0) - times
            if not left[length]:
                del left[length]
        return (capacity - sum(filling)) * times

    untried = [options()] if left else []  # for the next piece after each one in use
    for _ in range(TRIED):
        if best.total() <= fewest or not untried:
            break
        if not untried[-1]:
            untried.pop()
            if used:
                filling, times = used.pop()
                waste += take(filling, -times)
            continue
        filling = untried[-1].pop()
        times = min(left[x] // n for x, n in Counter(filling).items())
        waste += take(filling, times)
        used.append((filling, times))
        fits = waste <= (best.total() - 1) * capacity - total
        if fits and not left:
            best = Counter()
            for f, n in used:
                best[f] += n
        untried.append(options() if fits and left else [])
    return best


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int, with_ids: bool) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) for every piece of every row."""
    shipped = ship_tokenizer(spark, tokenizer_path)

    def cut(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        encoder = piece_encoder(shipped)
        end, width = END_ID.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            at = 0
            for part in by_bytes(t.as_py() for t in batch.column(1)):
                rows, pieces, starts, sizes, sums, ids = [], [], [], [], [], []
                for k, encoded in enumerate(encoder.encode(part), at):
                    encoded += end
                    for piece, start in enumerate(range(0, len(encoded), width)):
                        data = encoded[start : start + width]
                        rows.append(k)
                        pieces.append(piece)
                        starts.append(start // 4)
                        sizes.append(len(data) // 4)
                        sums.append(zlib.crc32(data))
                        if with_ids:
                            ids.append(np.frombuffer(data, "<u4").astype(np.int32))
                at += len(part)
                columns = [pa.array(pieces, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, sizes, sums))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs``.

    A document's tokens are followed by the end id 0.  Only documents longer than ``capacity`` are cut, into
    full pieces and a rest.  Pieces fill sequences from offset 0 without gaps.  ``ids_crc32`` is the CRC-32 of
    the ids as little-endian 32-bit numbers; ``with_ids`` adds the ids themselves, which
    :func:`join_sequences` puts together.  A NULL or empty text is the end id alone.  Repeated rows are
    packed row by row.  Other columns are not read.
    """
    pieces = materialize(spark, token_pieces(spark, docs, tokenizer_path, capacity, with_ids), "token-pieces")
    counts = dict(pieces.groupBy("length").count().collect())  # at most one row for each length up to capacity
    places = spark.sparkContext.broadcast(_places(pack_lengths(counts, capacity)))

    # Number the pieces of each length, part by part, so that a length that very many share isn't one group.
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = pieces.withColumn("number", within).join(parts, ["length", "part"])
    numbered = numbered.withColumn("number", F.col("first") + F.col("number")).drop("part", "first")

    def place(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        lengths, firsts, sequences, offsets = places.value
        keys = (lengths << 40) + firsts
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
            k = np.searchsorted(keys, (length << 40) + number, side="right") - 1
            found = [pa.array(sequences[k] + number - firsts[k]), pa.array(offsets[k])]
            names = [n for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *found], [*names, "sequence_id", "offset"])

    columns = [c for c in pieces.columns if c != "part"]
    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return numbered.select(*columns, "number").mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def _places(solution: Counter[Filling]):
    """Arrays by length and first piece number: the sequence of that piece, and the offset there.  The next
    pieces of the length go to the next sequences."""
    import numpy as np

    rows, given = [], Counter()
    sequence = 0
    for filling, n in sorted(solution.items(), reverse=True):
        offset = 0
        for length in filling:
            rows.append((length, given[length], sequence, offset))
            given[length] += n
            offset += length
        sequence += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) from the result of :func:`pack_documents` ``with_ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
