"""Removing lines that many documents repeat.

Lines travel as 16-byte hashes with their document and position.  Range-partitioned and sorted by hash,
document and position, equal lines follow each other, so one pass keeps the first document's and drops
the others'.  What comes back is a compressed bitmap per changed document, not its text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import ASCII_SPACE, text_key
from tablewright.shipping import ship_by_value
from tablewright.sinks.files import materialize

ship_by_value(__name__)

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def line_key(line: str) -> str:
    """The line as it is compared: ASCII white space stripped at both ends, A-Z lower-cased."""
    return line.strip(ASCII_SPACE).translate(_LOWER)


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_dropped, keep) for each document that loses lines.

    ``keep`` is a zlib-compressed bitmap of the document's lines, 1 for kept; lines beyond its end are
    kept.  Lines whose key has at least 20 characters and lies in at least 3 documents stay only in the
    largest doc_id that holds them.  Rows that share a doc_id are one document; those without one are
    together the smallest.  ``text_key`` tells texts of one doc_id apart.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def hashes(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows: list[list] = [[], [], [], []]
            for doc, mark, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for position, line in enumerate(text.split("\n")):
                    if len(line) >= MIN_CHARS and len(key := line_key(line)) >= MIN_CHARS:
                        digest = hashlib.blake2b(key.encode(), digest_size=16).digest()
                        for column, value in zip(rows, (digest, doc, mark, position), strict=True):
                            column.append(value)
            kinds = (pa.binary(), batch.schema.field(0).type, pa.int64(), pa.int32())
            arrays = [pa.array(r, t) for r, t in zip(rows, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["line", "doc_id", "text_key", "position"])

    texts = docs.where("text IS NOT NULL").select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    lines = texts.mapInArrow(hashes, f"line binary, doc_id {doc_type}, text_key bigint, position int")
    lines = materialize(spark, lines, "lines")

    order = ["line", F.desc_nulls_last("doc_id"), "text_key", "position"]
    # A line that very many documents share may lie in several partitions, cut between two documents.
    streamed = (
        lines.repartitionByRange(*order[:2])
        .sortWithinPartitions(*order)
        .mapInArrow(_stream, f"line binary, doc_id {doc_type}, text_key bigint, position int, documents bigint")
    )
    streamed = materialize(spark, streamed, "line-drops")
    # At most two lines of each partition reach into another one.
    cut = streamed.where("documents IS NOT NULL").groupBy("line").agg(
        F.sum("documents").alias("in_documents"), F.max("doc_id").alias("first_doc")
    )
    drops = streamed.where("documents IS NULL")
    decided = drops.where("line IS NULL").select("doc_id", "text_key", "position")
    undecided = drops.where("line IS NOT NULL").join(F.broadcast(cut), "line")
    resolved = undecided.where((F.col("in_documents") >= MIN_DOCUMENTS) & ~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    dropped = decided.unionByName(resolved.select("doc_id", "text_key", "position"))
    bitmap = F.udf(_bitmap, "binary", useArrow=True)
    positions = dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions"))
    return positions.select(
        "doc_id", "text_key", F.size("positions").cast("long").alias("n_dropped"), bitmap("positions").alias("keep")
    )


def _stream(batches: Iterator) -> Iterator:
    """Drop all but the first document of each line, within one sorted partition.

    A line's second document waits until a third is seen.  The partition's first line may have begun in
    the one before, and its last may go on in the next.  Their rows keep the line's hash, and a row with a
    number of ``documents`` tells how many of them are here and which is first.
    """
    import pyarrow as pa

    schema = None
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 5
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def rows() -> Iterator[tuple]:
        nonlocal schema
        for batch in batches:
            schema = schema or pa.schema([*batch.schema, pa.field("documents", pa.int64())])
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    open_run: tuple | None = None  # the latest line: hash, first document, documents, rows of the second one
    for at, (line, same_line) in enumerate(groupby(rows(), key=lambda r: r[0])):
        documents, first_doc, waiting = 0, None, []
        for doc, same_doc in groupby(same_line, key=lambda r: r[1]):
            documents += 1
            if documents == 1:
                first_doc = doc
                if at:
                    for _ in same_doc:
                        pass
                    continue
            for _, _, mark, position in same_doc:
                row = (line if at == 0 else None, doc, mark, position, None)
                if at and documents < MIN_DOCUMENTS:
                    waiting.append(row)
                    continue
                out.append(row)
                if len(out) >= 10_000:
                    yield flush()
            if documents == MIN_DOCUMENTS:
                out += waiting
                waiting = []
        if at == 0:
            out.append((line, first_doc, None, None, documents))
        open_run = (line, first_doc, documents, waiting) if at else None
        if len(out) >= 10_000:
            yield flush()
    if open_run:
        line, first_doc, documents, waiting = open_run
        out.append((line, first_doc, None, None, documents))
        out += [(line, *row[1:]) for row in waiting]
    if out:
        yield flush()


def _bitmap(positions: list[int]) -> bytes:
    import numpy as np

    keep = np.ones(max(positions) // 8 * 8 + 8, bool)
    keep[list(positions)] = False
    return zlib.compress(np.packbits(keep).tobytes())


def _kept_text(text: str | None, keep: bytes | None) -> str | None:
    import numpy as np

    if keep is None:
        return None
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k >= len(bits) or bits[k])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` gone, and columns n_lines (before) and n_dropped.

    A NULL or empty text is one empty line and stays as it is.  ``n_chars`` follows the text if there is such a column.
    """
    keep = repeated_lines(spark, docs).withColumnsRenamed({"doc_id": "_doc", "text_key": "_text", "n_dropped": "_dropped"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_text"))
    plain = docs.drop("n_lines", "n_dropped").withColumn("_key", text_key(F.col("text")))
    kept_text = F.udf(_kept_text, "string", useArrow=True)
    deduped = plain.join(keep, same, "left").withColumns(
        {
            "n_lines": F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long"),
            "n_dropped": F.coalesce("_dropped", F.lit(0)).cast("long"),
            # Unchanged texts needn't go through Python.
            "_kept": kept_text(F.when(F.col("keep").isNotNull(), F.col("text")), "keep"),
        }
    )
    deduped = deduped.withColumn("text", F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.col("_kept")))
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return deduped.select(*plain.drop("_key").columns, "n_lines", "n_dropped")
