"""Packing documents into fixed-length training sequences along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.llm.hilbert import document_keys, projection
from fieldwalk.llm.texts import staged
from fieldwalk.llm.tokenizers_io import byte_level_encoder, read_bytes

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Bytes of token ids that a task holds before it hands them on.
BYTES_AT_ONCE = 4_000_000
PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")
_PIECE = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                    for name, kind in map(str.split, PIECE_SCHEMA.split(", "))])


def _piece_rows(pieces: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*pieces), _PIECE)], _PIECE)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Cut the token stream of all documents into sequences; one row per piece of a document.

    Documents are range-partitioned and sorted by their Hilbert key, so that a sequence holds
    documents of like wording; copies share a key and are spread by a hash of their id.  Each
    partition fills its sequences to the last token, and only its final one stays short.
    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ``start`` the
    document's ids before it, ``offset`` its place in the sequence.

    A null or empty text is a document of the end id alone.  Repeated rows are packed once each.
    Other columns of ``docs`` are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_file))
    directions = docs.sparkSession.sparkContext.broadcast(projection())

    @F.pandas_udf("bigint")
    def curve_key(texts: pd.Series) -> pd.Series:
        return pd.Series(document_keys(texts, directions.value))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(vocabulary.value).encode
        end = end_id.to_bytes(4, "little")
        sequence, filled = TaskContext.get().partitionId() << 32, 0
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):  # one text at a time becomes a Python string
                doc_id, ids = doc_id.as_py(), encode(text.as_py()) + end
                total, start = len(ids) // 4, 0
                while start < total:
                    length = min(total - start, sequence_tokens - filled)
                    pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total,
                                   sequence, filled))
                    start, filled = start + length, filled + length
                    if filled == sequence_tokens:
                        sequence, filled = sequence + 1, 0
                held += len(ids)
                if held >= BYTES_AT_ONCE:
                    yield _piece_rows(pieces)
                    pieces, held = [], 0
        if pieces:
            yield _piece_rows(pieces)

    order = ["curve_key", "spread", "doc_id"]
    # Range partitioning reads its input twice; stored keys are computed once.
    keyed = staged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                   .withColumn("curve_key", curve_key("text")).withColumn("spread", F.xxhash64("doc_id")), "curve-keys")
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(pack, PIECE_SCHEMA))
