"""Documents packed into chunks, and questions that chunks put to the whole corpus.

Some operators need, for each piece of a text, something that only all
documents together tell: the ids of a word, or the first document that holds a
string. Instead of moving a row for each piece, a chunk of documents asks once
for each distinct piece, grouped into buckets; every bucket sees the questions
of all chunks, and the answers return to the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta

CHUNK_BYTES = 8 << 20
CHUNK_SCHEMA = "chunk long, documents binary"


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """An Arrow table as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def document_chunks(docs: DataFrame, total: int, size: int = CHUNK_BYTES) -> DataFrame:
    """(chunk, documents): compressed runs of documents with about ``size`` of the ``total`` bytes of text, dealt out by chunk.

    Only ``doc_id`` and ``text`` are kept; rows with a null id are left out.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        parts: list[pa.RecordBatch] = []
        held = number = 0

        def row() -> pa.RecordBatch:
            data = pack(pa.Table.from_batches(parts).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([(task << 32) + number]), pa.array([data], pa.binary())], ["chunk", "documents"])

        for part in ta.slices(batches, size=size // 8):
            parts.append(part)
            held += part.nbytes
            if held >= size:
                yield row()
                parts, held, number = [], 0, number + 1
        if parts:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(chunks, CHUNK_SCHEMA).repartition(max(8, total // size), "chunk")


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts, from which numbers of buckets are derived."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
