"""Binary token files: frequency-ranked ids encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent tokens take one byte.
Each control byte encodes the byte lengths of four ranks and is stored separately from the data bytes.

An output folder contains binary ``shards`` and a Parquet ``manifest`` listing them. All integers are little-endian::

    shard    = "TILTHTOK", uint32 n, n x uint32 (rank-to-id table), marker, block, marker, block, marker ...
    block    = uint32 CRC-32 of the rest, uint64 document count, uint64 control byte count, uint64 data byte count,
               uint64 global token offset, int64 doc_id ..., int64 n_tokens ..., control bytes, data bytes

Every document starts on a new control byte; unused slots in its last control byte are padded with rank 0.

The 33-byte sync marker is the same for all shards in a folder. Using it as the line separator lets Spark's text
source pass blocks through unchanged, which is why shards are named ``*.txt``. As a result, shards can be stored on
any file system Spark supports, are committed like any other output, and are splittable on read.
"""

import hashlib
import itertools
import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, regexp_extract

from tilth.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_numbers,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
)
from tilth.llm.learning import sample_ids
from tilth.llm.tokenising import SLICE_BYTES, TOKEN_ID_DTYPE, Vocabulary, WordEncoder
from tilth.sources.files import exists, hadoop_path
from tilth.workspace import Scratch

MAGIC = b"TILTHTOK"
SHARD_HEADER = "<8sI"
BLOCK_HEADER = "<IQQQQ"
CHECKSUM_BYTES = 4
MARKER_BYTES = 33
BLOCK_TOKENS = 2**20
MAX_SHARDS = 100_000
SAMPLED_IDS_PER_SHARD = 32
STORED_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four 32-bit ranks.
DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]
).reshape(256, 16)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_tokens: int = 2**24
) -> None:
    """Tokenise the documents and write them to shards in ascending ``doc_id`` order.

    Null or empty text yields only the end token. Rows with duplicate ids are all written, ordered by their encoded
    bytes. Shards hold about ``shard_tokens`` tokens, or more if needed to stay within ``MAX_SHARDS``. The manifest
    is written last, so its presence indicates a complete write. Raises FileExistsError if shards already exist.
    Rows with a null id and extra columns are dropped, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    id_dtype = np.min_scalar_type(vocabulary.size - 1)
    if exists(spark, f"{folder}/shards"):
        raise FileExistsError(f"{folder} already holds token files")
    with Scratch(spark) as scratch:
        tokenised = scratch.store(_tokenise(docs, vocabulary, id_dtype))
        frequencies = (
            tokenised.select(inline("frequencies"))
            .groupBy("id")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        frequencies = frequencies.sort_by([("n", "descending"), ("id", "ascending")])
        rank_to_id = frequencies["id"].to_numpy().astype(TOKEN_ID_DTYPE)
        counts = frequencies["n"].to_numpy()
        # A digest of the exact token counts is deterministic, and no document can be crafted to contain it.
        marker = (
            "\n" + hashlib.sha256(rank_to_id.tobytes() + counts.tobytes()).hexdigest()
        )[:MARKER_BYTES]
        documents = tokenised.filter(col("doc_id").isNotNull())
        bounds = _estimate_shard_bounds(
            documents, min(MAX_SHARDS, math.ceil(counts.sum() / shard_tokens))
        )
        extents = _compute_shard_extents(documents, bounds)
        shard_offsets = dict(
            zip(extents["shard"].to_pylist(), extents["start"].to_pylist())
        )
        encoded = _encode_documents(
            documents, id_dtype, rank_to_id, bounds
        ).repartitionById(len(bounds) + 1, col("shard"))
        ordered = encoded.sortWithinPartitions("doc_id", "data", "control")
        records = ordered.mapInArrow(
            lambda batches: _serialise_shard(batches, rank_to_id, shard_offsets),
            "record binary",
        )
        records.select(col("record").cast("string")).write.text(
            f"{folder}/shards", "none", lineSep=marker
        )
    spark.createDataFrame(extents).join(
        _list_shard_files(spark, folder), "shard"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed 32-bit ``ids``.

    Files not listed in the manifest are ignored. Raises if a shard is missing, truncated or corrupt.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    if invalid_shard := manifest.join(
        _list_shard_files(spark, folder), ["file", "n_bytes"], "left_anti"
    ).first():
        raise ValueError(
            f"{invalid_shard.file} is missing or does not have the size that the manifest states"
        )
    paths = [
        f"{folder}/shards/{shard.file}" for shard in manifest.select("file").collect()
    ]
    if not paths:
        return spark.createDataFrame([], STORED_DOCUMENT_SCHEMA)
    file_system, shard_path = hadoop_path(spark, paths[0])
    with closing(file_system.open(shard_path)) as stream:
        rank_to_id, marker = _read_header(stream.readNBytes)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["record"]):
            token_offset, doc_ids, ids, offsets = _decode_block(
                block.as_py(), rank_to_id
            )
            columns = [
                doc_ids,
                token_offset + offsets[:-1],
                np.diff(offsets),
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    records = spark.read.text(paths, lineSep=marker).select(
        col("value").cast("binary").alias("record")
    )
    return records.filter(col("record").substr(1, len(MAGIC)) != MAGIC).mapInArrow(
        decode, STORED_DOCUMENT_SCHEMA
    )


def read_shard(stream: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's document ids, token ids and document offsets. Training jobs can call this without Spark."""
    rank_to_id, _ = _read_header(stream.read)
    while header := stream.read(struct.calcsize(BLOCK_HEADER)):
        _, n_docs, control_bytes, data_bytes, _ = struct.unpack(BLOCK_HEADER, header)
        yield _decode_block(
            header + stream.read(16 * n_docs + control_bytes + data_bytes), rank_to_id
        )[1:]
        stream.read(MARKER_BYTES)


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit ranks as control bytes and data bytes. The number of ranks must be a multiple of four."""
    extra_bytes = sum((ranks >= 2**bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        extra_bytes[0::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return control, ranks.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8).compress(
        DATA_BYTE_MASKS.take(control, 0).ravel()
    )


def decode_ranks(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of ``encode_ranks``, using a single table lookup to position all data bytes."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(DATA_BYTE_MASKS.take(control, 0))] = data
    return decoded.view(TOKEN_ID_DTYPE)


def _tokenise(docs: DataFrame, vocabulary: Vocabulary, id_dtype: np.dtype) -> DataFrame:
    """Tokenise documents, also emitting one row of token frequencies per partition to avoid a second pass."""

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        token_counts = np.zeros(vocabulary.size, np.int64)
        names = ["doc_id", "n_tokens", "ids", "frequencies"]
        frequencies_type = pa.list_(pa.struct({"id": pa.int64(), "n": pa.int64()}))
        for batch in batches:
            for start_row, n_rows in iter_slices(
                flatten_bytes(batch["text"])[1], SLICE_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"].slice(start_row, n_rows))
                token_counts += np.bincount(ids, minlength=vocabulary.size)
                doc_ids = batch["doc_id"].slice(start_row, n_rows)
                packed = to_binary_array(ids.astype(id_dtype), offsets)
                yield pa.record_batch(
                    [
                        doc_ids,
                        np.diff(offsets),
                        packed,
                        pa.nulls(n_rows, frequencies_type),
                    ],
                    names=names,
                )
        nonzero_counts = pa.StructArray.from_arrays(
            [np.flatnonzero(token_counts), token_counts[token_counts > 0]], ["id", "n"]
        )
        frequencies = pa.ListArray.from_arrays([0, len(nonzero_counts)], nonzero_counts)
        null_columns = [
            pa.nulls(1, dtype) for dtype in (pa.int64(), pa.int64(), pa.binary())
        ]
        yield pa.record_batch([*null_columns, frequencies], names=names)

    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    schema = "doc_id long, n_tokens long, ids binary, frequencies array<struct<id: long, n: long>>"
    return texts.mapInArrow(tokenise, schema)


def _estimate_shard_bounds(documents: DataFrame, n_shards: int) -> np.ndarray:
    """Estimate ``doc_id`` boundaries that split the documents into roughly equal ranges.

    Spark's range partitioning would encode every document twice to find these boundaries.
    """
    if n_shards <= 1:
        return np.empty(0, np.int64)
    sampled_docs = sample_ids(
        documents.select("doc_id"), n_shards * SAMPLED_IDS_PER_SHARD
    )
    sample = np.sort(sampled_docs.toArrow()["doc_id"].to_numpy())
    return (
        np.unique(sample[np.arange(1, n_shards) * len(sample) // n_shards])
        if len(sample)
        else sample
    )


def _assign_shards(doc_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, doc_ids, "right").astype(np.int32)


def _compute_shard_extents(documents: DataFrame, bounds: np.ndarray) -> pa.Table:
    """Collect each shard's ``doc_id`` range, ``n_tokens`` and ``start`` offset (at most ``MAX_SHARDS`` rows)."""

    @arrow_udf("int")
    def get_shard_id(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_assign_shards(doc_ids.to_numpy(), bounds))

    extents = documents.groupBy(get_shard_id("doc_id").alias("shard")).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    extents = extents.toArrow().sort_by("shard")
    return extents.append_column(
        "start", pa.array(counts_to_offsets(extents["n_tokens"].to_numpy())[:-1])
    )


def _encode_documents(
    documents: DataFrame, id_dtype: np.dtype, rank_to_id: np.ndarray, bounds: np.ndarray
) -> DataFrame:
    """Encode each document and assign its shard. Encoding before repartitioning minimises the shuffle size."""
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, TOKEN_ID_DTYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, n_rows in iter_slices(
                flatten_numbers(batch["ids"], id_dtype)[1], BLOCK_TOKENS
            ):
                ids, offsets = flatten_numbers(
                    batch["ids"].slice(start_row, n_rows), id_dtype
                )
                doc_ids = batch["doc_id"].slice(start_row, n_rows).to_numpy()
                counts = np.diff(offsets)
                control, data = encode_ranks(
                    np.insert(
                        id_to_rank.take(ids), np.repeat(offsets[1:], -counts % 4), 0
                    )
                )
                control_offsets = counts_to_offsets((counts + 3) // 4)
                yield pa.record_batch(
                    {
                        "shard": _assign_shards(doc_ids, bounds),
                        "doc_id": doc_ids,
                        "n_tokens": counts,
                        "control": to_binary_array(control, control_offsets),
                        "data": to_binary_array(
                            data,
                            counts_to_offsets(
                                DATA_BYTE_MASKS.sum(axis=1).take(control)
                            )[control_offsets],
                        ),
                    }
                )

    schema = "shard int, doc_id long, n_tokens long, control binary, data binary"
    return documents.select("doc_id", "ids").mapInArrow(encode, schema)


def _serialise_shard(
    batches: Iterator[pa.RecordBatch],
    rank_to_id: np.ndarray,
    shard_offsets: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    """Serialise one sorted partition as a shard header followed by its blocks."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    yield pa.record_batch(
        {
            "record": [
                struct.pack(SHARD_HEADER, MAGIC, len(rank_to_id)) + rank_to_id.tobytes()
            ]
        }
    )
    token_offset = shard_offsets[first_batch["shard"][0].as_py()]
    for batch in itertools.chain([first_batch], batches):
        offsets = counts_to_offsets(batch["n_tokens"].to_numpy())
        for start_row, n_rows in iter_slices(offsets, BLOCK_TOKENS):
            yield pa.record_batch(
                {
                    "record": [
                        _encode_block(
                            batch.slice(start_row, n_rows),
                            token_offset + offsets[start_row],
                        )
                    ]
                }
            )
        token_offset += offsets[-1]


def _encode_block(documents: pa.RecordBatch, token_offset: int) -> bytes:
    doc_ids, counts = (
        documents[column].to_numpy().astype("<i8") for column in ("doc_id", "n_tokens")
    )
    control, data = (
        flatten_bytes(documents[column])[0] for column in ("control", "data")
    )
    header = struct.pack(
        BLOCK_HEADER, 0, len(doc_ids), len(control), len(data), token_offset
    )[CHECKSUM_BYTES:]
    payload = b"".join([header, doc_ids, counts, control, data])
    return zlib.crc32(payload).to_bytes(CHECKSUM_BYTES, "little") + payload


def _decode_block(
    block: bytes, rank_to_id: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Verify a block's checksum and return its global token offset, document ids, token ids and document offsets."""
    checksum, n_docs, control_bytes, _, token_offset = struct.unpack_from(
        BLOCK_HEADER, block
    )
    if zlib.crc32(memoryview(block)[CHECKSUM_BYTES:]) != checksum:
        raise ValueError("a block of the token shard is damaged")
    body = np.frombuffer(block[struct.calcsize(BLOCK_HEADER) :], np.uint8)
    index, control, data = np.split(body, np.cumsum([16 * n_docs, control_bytes]))
    (doc_ids, counts), ranks = index.view("<i8").reshape(2, -1), decode_ranks(
        control, data
    )
    padding_indices = concat_ranges(
        counts_to_offsets(counts + -counts % 4)[:-1] + counts, -counts % 4
    )
    return (
        token_offset,
        doc_ids,
        rank_to_id.take(np.delete(ranks, padding_indices)),
        counts_to_offsets(counts),
    )


def _read_header(read: Callable[[int], bytes]) -> tuple[np.ndarray, str]:
    """Read a shard header and return the rank-to-id table and the sync marker."""
    magic, n_ranks = struct.unpack(SHARD_HEADER, read(struct.calcsize(SHARD_HEADER)))
    if magic != MAGIC:
        raise ValueError("not a token shard")
    return (
        np.frombuffer(read(n_ranks * TOKEN_ID_DTYPE.itemsize), TOKEN_ID_DTYPE, n_ranks),
        read(MARKER_BYTES).decode(),
    )


def _list_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each shard file's name and size, along with the id of the partition that wrote it."""
    file_name = col("_metadata.file_name")
    shard_id = regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("int")
    files = spark.read.format("binaryFile").load(f"{folder}/shards")
    return files.select(
        shard_id.alias("shard"), file_name.alias("file"), col("length").alias("n_bytes")
    )
