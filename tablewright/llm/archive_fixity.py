"""Fixity audit of WARC replicas with Merkle trees.

Every record is hashed, then ranges of offsets in an archive file, ranges of ranges up to the whole file,
shelves of files, and last the replica.  Two replicas are compared from the top, and only branches that
differ are followed down to the records at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sinks.files import materialize


# The lowest ranges span this many bytes of a file, and each range above so many below it.
RANGE_BITS = 20
FAN_BITS = 4
SHELVES = 1024


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, hash) from (archive, offset, record); ``record`` is the stored bytes."""
    digest = F.unhex(F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256))
    return records.select("archive", F.col("offset").cast("long").alias("offset"), digest.alias("hash"))


def _parent(nodes: DataFrame, order: str, **keys: Column) -> DataFrame:
    """Hash the ``nodes`` that share ``keys``, in order."""
    children = F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), "hash")))
    lines = F.transform(children, lambda c: F.concat_ws(" ", c["at"].cast("string"), F.hex(c["hash"])))
    digest = F.unhex(F.sha2(F.array_join(lines, "\n"), 256))
    return nodes.groupBy(*(c.alias(n) for n, c in keys.items())).agg(digest.alias("hash"))


def hash_tree(spark: SparkSession, hashes: DataFrame, height: int) -> list[tuple[list[str], DataFrame]]:
    """Levels of the tree from the root down to single offsets, each with its keys and a hash.

    ``height`` is the number of range levels.
    """
    archive = F.col("archive")
    level = _parent(hashes, "offset", archive=archive, offset=F.col("offset"))
    levels = [(["archive", "offset"], level)]
    for k in range(height):
        below, bits = ("offset", RANGE_BITS) if k == 0 else (f"range_{k - 1}", FAN_BITS)
        level = _parent(level, below, archive=archive, **{f"range_{k}": F.shiftright(below, bits)})
        if k == 0:  # all levels above are built from this one
            level = materialize(spark, level, "hashed-ranges")
        levels.append((["archive", f"range_{k}"], level))
    level = _parent(level, f"range_{height - 1}", archive=archive)
    levels.append((["archive"], level))
    level = _parent(level, "archive", shelf=_shelf())
    levels.append((["shelf"], level))
    levels.append((["replica"], _parent(level, "shelf", replica=F.lit(0))))
    return levels[::-1]


def _shelf() -> Column:
    return F.pmod(F.xxhash64("archive"), F.lit(SHELVES))


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of nodes whose hashes differ or that only one side has, with both hashes."""
    left = ours.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("hash").alias("hash"))
    right = theirs.select(*keys, F.col("hash").alias("replica_hash"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"_{k}").eqNullSafe(F.col(k))
    both = left.join(right, same, "full").where(~F.col("hash").eqNullSafe(F.col("replica_hash")))
    known = F.col("hash").isNotNull()
    return both.select(*(F.when(known, F.col(f"_{k}")).otherwise(F.col(k)).alias(k) for k in keys), "hash", "replica_hash")


def audit_replica(spark: SparkSession, records: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, state, hash, replica_hash) for every place where ``replica`` differs from ``records``.

    Both have a row (archive, offset, record) for each WARC record: the file, where the record starts in it,
    and its stored bytes.  ``state`` is ``changed``, ``missing`` (from the replica) or ``extra``.  Equal
    replicas, or two empty ones, give no rows.  A NULL record counts as an empty one, and NULL archives or
    offsets as names of their own.  Several records at one offset are compared together, in any order.
    Other columns are not read.
    """
    hashes = [materialize(spark, record_hashes(side), "record-hashes") for side in (records, replica)]
    farthest = max((side.agg(F.max("offset")).first()[0] or 0) for side in hashes)
    height = 1 + max(0, -(-((farthest >> RANGE_BITS).bit_length()) // FAN_BITS))
    suspect = None
    for (keys, ours), (_, theirs) in zip(*(hash_tree(spark, side, height) for side in hashes), strict=True):
        if suspect is not None:
            ours, theirs = (_below(suspect, side, keys) for side in (ours, theirs))
        suspect = materialize(spark, _differing(ours, theirs, keys), "suspect-branches")
        if suspect.isEmpty():
            break
    if "offset" not in suspect.columns:
        suspect = suspect.select(
            F.lit(None).cast(records.schema["archive"].dataType).alias("archive"),
            F.lit(None).cast("long").alias("offset"),
            "hash",
            "replica_hash",
        )
    state = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return suspect.select("archive", "offset", state.alias("state"), F.hex("hash").alias("hash"), F.hex("replica_hash").alias("replica_hash"))


def _below(suspect: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """The ``nodes`` under the suspect branches one level up."""
    above = [c for c in suspect.columns if c not in ("hash", "replica_hash")]
    if above == ["replica"]:
        return nodes
    derived = {"shelf": _shelf()}
    if keys[-1] == "offset":
        derived["range_0"] = F.shiftright("offset", RANGE_BITS)
    elif keys[-1].startswith("range_"):
        derived[f"range_{int(keys[-1][6:]) + 1}"] = F.shiftright(keys[-1], FAN_BITS)
    same = F.lit(True)
    for name in above:
        same = same & derived.get(name, F.col(name) if name in keys else None).eqNullSafe(F.col(f"above_{name}"))
    return nodes.join(suspect.select(*(F.col(n).alias(f"above_{n}") for n in above)), same, "left_semi")
