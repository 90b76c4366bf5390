"""Write the token ids of all documents to compressed files, in the order of their ids, and read them back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lumbung.llm.rans import decode_segment, encode_segment
from lumbung.llm.tokens import shared_encoder
from lumbung.session import new_run_dir

SEGMENT_IDS = 1 << 22
TOKEN_FILE = "first_doc long, part int, segment int, n_ids long, doc_ids array<long>, sizes array<long>, ids binary"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write ``documents`` (doc_id, text) to ``folder`` as segments of compressed ids.

    Documents stand in ascending order of doc_id, a null first, and texts of the
    same doc_id in their own order. Each ends with ``end_id``; a null or empty
    text has no other id. A segment is one row: where it belongs, the documents
    in it with their numbers of ids, and their ids as ``rans.encode_segment``
    writes them. It holds about SEGMENT_IDS ids, and never part of a document.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        number, size, docs, ids = 0, 0, [], []

        def row() -> pa.RecordBatch:
            values = [[number], [size], [[doc for doc, _ in docs]], [[n for _, n in docs]], [encode_segment(np.frombuffer(b"".join(ids), "<u4"))]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            arrays = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["segment", "n_ids", "doc_ids", "sizes", "ids"])

        for batch in batches:
            for begin in range(0, len(batch), 500):
                some = batch.slice(begin, 500)
                for doc, own in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    docs.append((doc, len(own) // 4 + 1))
                    ids += [own, end]
                    size += len(own) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield row()
                        number, size, docs, ids = number + 1, 0, [], []
        if docs:
            yield row()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(segments, "segment int, n_ids long, doc_ids array<long>, sizes array<long>, ids binary")
    written = written.select(F.col("doc_ids")[0].alias("first_doc"), F.spark_partition_id().alias("part"), "*")
    written.write.parquet(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, start, n_tokens, ids_crc32) for segments (start, doc_ids, sizes, ids)."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_segment(row["ids"]).tobytes()
            sizes = np.array(row["sizes"], dtype=np.int64)
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[4 * (end - size) : 4 * end]) for end, size in zip(ends.tolist(), row["sizes"], strict=True)]
            arrays = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and the checksum is that of its ids as little-endian
    unsigned 32-bit integers. All ids are decoded for it.
    """
    files = spark.read.schema(TOKEN_FILE).parquet(folder)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "segment", "n_ids").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    placed = files.drop("n_ids").join(starts.drop("n_ids"), ["part", "segment"])
    return placed.select("start", "doc_ids", "sizes", "ids").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a source folder's documents as byte-level BPE ids and return their index, read from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), folder, tokenizer, end_id=2)
    return read_token_index(spark, folder)
