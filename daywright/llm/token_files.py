"""Write documents as range-coded token ids in binary files, and read them back.

A dataset is a directory. ``shards`` contains one file per write task, and ``index`` is a Parquet
table of the segments in those files. Spark commits the index, so it references only files from
successful tasks, and the dataset exists once the index is committed. A segment holds whole
documents in the following little-endian layout:

* magic bytes ``DWT1``, then document count, block count, ids per block and vocab size (``uint32``);
* for each document, its id (``int64``), id validity flag (``uint8``) and length (``int64``);
* for each block, its number of 32-bit words and the CRC-32 of its token ids (``uint32``);
* the CRC-32 of all the above;
* the encoded words of each block, as produced by :mod:`daywright.llm.range_coder`.
"""

import struct
from collections.abc import Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daywright.errors import TableNotFound, TargetExists
from daywright.llm import range_coder
from daywright.llm.range_coder import EncodedBlocks, CorruptDataError
from daywright.llm.support.arrays import Ragged, lengths_to_offsets
from daywright.llm.support.words import rebatch_by_text_size
from daywright.llm.support.workers import (
    clear_model_cache,
    resolve_file_system,
    prepare_workers,
    release_memory,
    get_cached_model,
)
from daywright.llm.tokenizing import TextEncoder
from daywright.operators.skew import repartition_by_keys
from daywright.sources.files import Folder

_MAGIC = b"DWT1"
_HEADER = struct.Struct("<4sIIII")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<i8")])
_BLOCK_DTYPE = np.dtype([("words", "<u4"), ("checksum", "<u4")])
_INDEX_SCHEMA = (
    StructType()
    .add("shard", "long")
    .add("file", "string")
    .add("offset", "long")
    .add("n_bytes", "long")
    .add("first_id", "long")
    .add("n_ids", "long")
)

_CHUNK_BYTES = 5 << 20
_IDS_PER_SEGMENT = range_coder.LANES * range_coder.IDS_PER_BLOCK


def pack_segment(
    documents: np.ndarray, ids: np.ndarray, vocab_size: int, block_size: int
) -> bytes:
    """Serialize document metadata and token ids into a segment."""
    words, checksums = range_coder.encode(ids, vocab_size, block_size)
    blocks = np.rec.fromarrays([words.lengths, checksums], _BLOCK_DTYPE)
    header = _HEADER.pack(_MAGIC, len(documents), len(blocks), block_size, vocab_size)
    header += documents.tobytes() + blocks.tobytes()
    return header + _CHECKSUM.pack(crc32(header)) + words.values.tobytes()


def unpack_segment(segment: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a segment into document metadata and token ids.

    Raises ``CorruptDataError`` on any checksum mismatch.
    """
    magic, n_documents, n_blocks, block_size, vocab_size = _HEADER.unpack_from(segment)
    blocks_offset = _HEADER.size + n_documents * _DOCUMENT_DTYPE.itemsize
    header_end = blocks_offset + n_blocks * _BLOCK_DTYPE.itemsize
    words_offset = header_end + _CHECKSUM.size
    if magic != _MAGIC or segment[header_end:words_offset] != _CHECKSUM.pack(
        crc32(segment[:header_end])
    ):
        raise CorruptDataError("the head of a segment fails its checksum")
    documents = np.frombuffer(segment, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    blocks = np.frombuffer(segment, _BLOCK_DTYPE, n_blocks, blocks_offset)
    words = Ragged(
        np.frombuffer(segment[words_offset:], range_coder.WORD_DTYPE),
        lengths_to_offsets(blocks["words"]),
    )
    encoded = EncodedBlocks(words, blocks["checksum"])
    n_tokens = documents["length"].sum()
    return documents, range_coder.decode(encoded, n_tokens, vocab_size, block_size)


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    id_dtype = np.min_scalar_type(max(encoder.vocabulary - 1, end_id))
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        doc_ids = batch["doc_id"]
        ids = encoder.encode(batch["text"])
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), ids.lengths + 1]
        terminated_ids = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], end_id)
        yield np.rec.fromarrays(columns, _DOCUMENT_DTYPE), terminated_ids


def _iter_segments(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Buffer tokenized chunks into segments sized to fill the range coder's lanes."""
    buffer = []

    def flush() -> tuple[np.ndarray, ...]:
        segment = tuple(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return segment

    for documents, ids in chunks:
        if (
            buffer
            and sum(len(chunk_ids) for _, chunk_ids in buffer) + len(ids)
            > _IDS_PER_SEGMENT
        ):
            yield flush()
        buffer.append((documents, ids))
    if buffer:
        yield flush()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_size: int = range_coder.IDS_PER_BLOCK,
) -> None:
    """Tokenize the full ``text`` of every row, append ``end_id``, and write a dataset to ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Documents are sorted by the
    integer ``doc_id``, ascending with nulls first. Rows that share an id, including exact
    duplicates, are all stored, ordered by text hash. Null text is treated as empty and produces
    only ``end_id``. Other columns are ignored. Empty input produces an empty dataset. An
    interrupted write can be retried; a committed dataset is never overwritten.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.has("index/_SUCCESS"):
        raise TargetExists(f"there are already token files at {path}")
    prepare_workers(spark)
    tokenizer_bc = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    shards_uri = f"{folder.path}/shards"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_cached_model(TextEncoder, tokenizer_bc.value)
        shard_id = TaskContext.get().partitionId()
        vocab_size = max(encoder.vocabulary, end_id + 1)
        fs, shards_dir = resolve_file_system(shards_uri)
        fs.create_dir(shards_dir)
        file_name = f"part-{shard_id:06d}-{uuid4().hex}.tokens"
        entries, token_offset = [], 0
        with fs.open_output_stream(f"{shards_dir}/{file_name}") as out:
            for documents, ids in _iter_segments(
                _tokenise_batches(batches, encoder, end_id)
            ):
                # Release memory freed by tokenization and encoding so it does not accumulate.
                release_memory()
                segment = pack_segment(documents, ids, vocab_size, block_size)
                entries.append(
                    (
                        shard_id,
                        file_name,
                        out.tell(),
                        len(segment),
                        token_offset,
                        len(ids),
                    )
                )
                out.write(segment)
                token_offset += len(ids)
                del ids, segment
                release_memory()
        if entries:
            yield pa.record_batch(list(zip(*entries)), _INDEX_SCHEMA.names)

    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sanitized_df = sorted_df.select("doc_id", F.make_valid_utf8("text").alias("text"))
    index_df = sanitized_df.mapInArrow(write_shard, _INDEX_SCHEMA)
    index_df.repartition(1).write.mode("append").parquet(f"{folder.path}/index")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify a dataset, returning one row per document.

    ``start`` is the document's token offset in the dataset, ``n_tokens`` is its token count
    including the end token, and ``ids_crc32`` is the CRC-32 of its token ids as little-endian
    ``uint32``. The token ids are returned in ``ids`` if ``with_ids`` is true.
    """
    folder = Folder(spark, path)
    if not folder.has("index/_SUCCESS"):
        raise TableNotFound(f"there are no token files at {path}")
    prepare_workers(spark)
    shards_uri = f"{folder.path}/shards"

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_model_cache()
        fs, shards_dir = resolve_file_system(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{shards_dir}/{entry['file']}") as shard_file:
                segment = shard_file.read_at(entry["n_bytes"], entry["offset"])
            if len(segment) != entry["n_bytes"]:
                raise CorruptDataError(f"{entry['file']} is cut short")
            documents, values = unpack_segment(segment)
            ids = Ragged(values.view("<i4"), lengths_to_offsets(documents["length"]))
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids_crc32": [crc32(row) for row in ids.rows()],
            }
            yield pa.record_batch(
                columns | ({"ids": ids.to_arrow()} if with_ids else {})
            )
            del values, ids

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder.path}/index")
    # This unpartitioned window processes only one row per shard file.
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_totals = index_df.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    with_offsets = index_df.join(
        shard_totals.select("shard", shard_offset.alias("before")), "shard"
    )
    segments = repartition_by_keys(
        with_offsets.withColumn("start", F.col("before") + F.col("first_id"))
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return segments.mapInArrow(
        read_segments, schema + (", ids array<int>" if with_ids else "")
    )
