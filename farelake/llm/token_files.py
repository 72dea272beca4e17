"""Read and write a corpus as binary shards of token ids, sorted by document id.

``shards/`` holds the files, and ``manifest/`` is a Parquet table with each shard's offset in the global token
stream. A shard contains a header, its documents' ids and lengths, and their token ids as ``pfor`` blocks.
It ends with a CRC-32 of the preceding bytes and the magic bytes ``PFR1``.

Shards are written with Spark's text writer, one record per file, so any file system Spark supports works
and failed tasks leave no partial output. This is also why the file names end in ``.txt``.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, spark_partition_id, substring, xxhash64

from farelake.llm import pfor
from farelake.llm.batches import Batches, sizes_to_offsets, slice_bounds, slice_batches
from farelake.llm.documents import doc_id, text
from farelake.llm.offsets import with_prefix_sum
from farelake.llm.settings import limit_arrow_batch_size
from farelake.llm.tokenizing import ID_TYPE, ids_to_binary_array, broadcast_encoder
from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize

MAGIC = "PFR1"

# Big-endian, so Spark SQL can parse the fields as hex. Shards are ordered by task, then by number.
_HEADER_DTYPE = np.dtype(
    [("task", ">u4"), ("number", ">u4"), ("documents", ">u4"), ("tokens", ">u8")]
)
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)
_CHECKSUM_BYTES = 4


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 22,
    percentile: float = 90,
) -> None:
    """Tokenize each document using ``tokenizer_path``, append ``end_id``, and write the ids to a new ``folder``.

    A shard is closed once it reaches ``file_tokens`` tokens, and documents never span shards. A null or empty text
    produces only ``end_id``. Null document ids sort first. Rows with duplicate ids are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    tokenize = broadcast_encoder(spark, tokenizer_path, end_id)

    def build_shards(batches: Batches) -> Iterator[tuple[np.ndarray, pfor.Compressor]]:
        entries = []
        compressor = pfor.Compressor(percentile)
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenize(batch["text"])
            entries.append(_build_document_entries(batch["doc_id"], np.diff(offsets)))
            compressor.add(ids)
            if compressor.count >= file_tokens:
                yield np.concatenate(entries), compressor
                entries = []
                compressor = pfor.Compressor(percentile)
        if entries:
            yield np.concatenate(entries), compressor

    def encode_shards(batches: Batches) -> Batches:
        for shard_index, (documents, compressor) in enumerate(build_shards(batches)):
            header = np.array(
                (
                    TaskContext.get().partitionId(),
                    shard_index,
                    len(documents),
                    compressor.count,
                ),
                _HEADER_DTYPE,
            )
            body = header.tobytes() + documents.tobytes() + compressor.finish()
            yield pa.record_batch({"content": [body + _checksum(body)]})

    # Salt with the partition id so that heavily duplicated rows can spread across range partitions.
    keyed_df = docs.select(
        doc_id(),
        xxhash64(text()).alias("hash"),
        spark_partition_id().alias("origin"),
        text(),
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "hash", "origin"
    ).sortWithinPartitions("doc_id", "hash")
    shards_df = sorted_df.select("doc_id", "text").mapInArrow(
        encode_shards, "content binary"
    )
    writer = shards_df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with limit_arrow_batch_size(spark):
        writer.text(f"{folder}/shards", compression="none", lineSep=MAGIC)
    headers_df = _read_shard_files(spark, folder).select(
        "file", *map(_parse_header_field, _HEADER_DTYPE.names)
    )
    manifest_df = with_prefix_sum(
        materialize(headers_df), [], "task", ["number"], col("tokens")
    )
    manifest_df.selectExpr(
        "file", "documents", "tokens", "preceding AS first_token"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and ``file``."""

    def decode_shards(batches: Batches) -> Batches:
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"]):
                yield from _read_shard_documents(
                    Shard(memoryview(content.as_buffer())), name
                )

    schema = "file string, doc_id long, in_file long, n_tokens long, ids binary"
    manifest_lookup = Lookup(
        spark.read.parquet(f"{folder}/manifest").select("file", "first_token"), ["file"]
    )
    documents_df = manifest_lookup.join_to(
        _read_shard_files(spark, folder).mapInArrow(decode_shards, schema)
    )
    return documents_df.selectExpr(
        "doc_id", "first_token + in_file AS start", "n_tokens", "ids", "file"
    )


class Shard:
    """Random access to the documents in one token file, for training. Raises ``ValueError`` if the file is corrupt."""

    def __init__(self, content: bytes | memoryview) -> None:
        body = memoryview(content)[: -_CHECKSUM_BYTES - len(MAGIC)]
        if bytes(content[len(body) :]) != _checksum(body) + MAGIC.encode():
            raise ValueError("not a token file, or a damaged one")
        reader = pfor.BufferReader(body)
        documents = reader.take(
            _DOCUMENT_DTYPE, reader.take(_HEADER_DTYPE, 1)["documents"].item()
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        self.offsets = sizes_to_offsets(documents["n_tokens"])
        self.blocks = pfor.CompressedBlocks(reader.rest)

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard."""
        return self.blocks.read(self.offsets[index], self.offsets[index + 1])


def _read_shard_documents(shard: Shard, name: pa.Scalar) -> Batches:
    """Yield a shard's documents as record batches, using the block index to decompress one slice at a time."""
    for start, count in slice_bounds(np.diff(shard.offsets) * ID_TYPE.itemsize):
        offsets = shard.offsets[start : start + count + 1]
        yield pa.record_batch(
            {
                "file": pa.repeat(name, count),
                "doc_id": shard.doc_ids.slice(start, count),
                "in_file": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_to_binary_array(
                    shard.blocks.read(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )


def _build_document_entries(doc_ids: pa.Array, n_tokens: np.ndarray) -> np.ndarray:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        n_tokens,
    ]
    return np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE)


def _checksum(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{folder}/shards")
        .selectExpr("_metadata.file_name AS file", "content")
    )


def _parse_header_field(name: str) -> Column:
    dtype, offset = _HEADER_DTYPE.fields[name]
    return (
        conv(F.hex(substring("content", offset + 1, dtype.itemsize)), 16, 10)
        .cast("long")
        .alias(name)
    )
