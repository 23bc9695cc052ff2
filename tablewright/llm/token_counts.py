"""Token counts of documents without ever returning their tokens."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.tokens import by_bytes, piece_encoder, ship_tokenizer
from tablewright.shipping import ship_by_value

ship_by_value(__name__)


def count_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_bytes, n_tokens) for every row of ``docs``.

    ``n_bytes`` is the UTF-8 size of the text, ``n_tokens`` what the tokenizer gives for the whole text
    without begin, end or added special tokens.  A NULL or empty text counts 0 of both; repeated rows are
    counted row by row; other columns are not read.  Texts are encoded in batches balanced by size, and
    long ones are cut where the tokenizer would cut them anyway.
    """
    shipped = ship_tokenizer(spark, tokenizer_path)

    def lengths(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = piece_encoder(shipped)
        for batch in batches:
            texts = batch.column(1)
            n_tokens = [len(ids) // 4 for part in by_bytes(t.as_py() for t in texts) for ids in encoder.encode(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n_tokens, pa.int64())], ["key", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text", f"coalesce(octet_length(`{text}`), 0L) AS n_bytes")
    counted = rows.mapInArrow(lengths, f"key {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumnRenamed("key", key)
