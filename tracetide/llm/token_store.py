"""Store token ids as fixed-size blocks of compressed bit or byte planes, with a chunk index.

The high bits of token ids vary far less than the low bits, so zstandard compresses them better separately. A store
is a directory with two Parquet tables, so Spark's commit protocol protects it against executor loss:

``chunks/``
    One row per block: its ``shard``, its ``offset`` within the shard, ``n_ids``, ``plane_bits``, the ``planes``
    (least significant first) as checksummed zstandard frames, and the ``documents`` that overlap it. A shard is a
    range of document ids written by one task; only its last block can be partial.
``index/``
    One row per chunk: its global ``start`` offset, its size, its first and last document and its file name. The
    index is written last, so a store without one is incomplete.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    element_at,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracetide.llm.batches import shared, iter_text_slices, sanitized_text
from tracetide.llm.encoding import CachingEncoder
from tracetide.operators.joins import lookup_table

_CHUNK_SCHEMA = (
    "shard int, offset long, n_ids int, n_bytes int, plane_bits int, planes array<binary>, "
    "documents array<struct<doc_id: long, offset: long, n_tokens: long>>"
)
_PIECE_SCHEMA = "doc_id long, start long, n_tokens long, piece_start long, ids binary"
_ID_TYPE = np.dtype("<u4")
# Bytes of text per encoder call. Each call scans the encoder's entire cache, so fewer, larger calls are cheaper.
_ENCODE_BATCH_BYTES = 6 << 20
# The planes are already compressed. Rows are wide, so small row groups keep read batches small.
_CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
}


def pack_planes(ids: np.ndarray, plane_bits: int, level: int = 3) -> list[bytes]:
    """Split a block into as many 1-bit or 8-bit planes as its largest id requires, and compress each plane."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    planes = (
        (ids >> shift).astype(np.uint8)
        for shift in range(0, int(ids.max()).bit_length(), plane_bits)
    )
    return [
        compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        for plane in planes
    ]


def unpack_planes(planes: Sequence[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Decompress planes into a block of token ids. Inverse of :func:`pack_planes`."""
    ids = np.zeros(n_ids, _ID_TYPE)
    for plane_index, frame in enumerate(planes):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        ids |= (np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane).astype(
            _ID_TYPE
        ) << plane_index * plane_bits
    return ids


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. Ids are returned as binary values of little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        *,
        block_size: int = 1 << 17,
        plane_bits: int = 8,
    ) -> "TokenStore":
        """Tokenize each text, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

        A null or empty text is stored as just ``end_id``. Duplicate rows are kept, rows with the same ``doc_id`` are
        ordered by text, and null ids sort first. The only shuffle is the sort, which runs before tokenization.
        """
        if plane_bits not in (1, 8) or block_size < 1 or not 0 <= end_id < 2**32:
            raise ValueError(
                "plane_bits must be 1 or 8, block_size positive, and end_id fit 32 bits"
            )
        spark = documents.sparkSession
        get_encoder = shared(spark, CachingEncoder(tokenizer_path))
        schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            for offset, ids, doc_entries in _iter_blocks(
                _encode_documents(batches, get_encoder(), end_id), block_size
            ):
                planes = pack_planes(ids, plane_bits)
                row = (
                    shard,
                    offset,
                    len(ids),
                    sum(map(len, planes)),
                    plane_bits,
                    planes,
                    doc_entries,
                )
                yield pa.record_batch([[value] for value in row], schema=schema)

        # Include a text prefix in the range key so that a skewed doc_id can be split across partitions.
        shards = documents.select("doc_id", sanitized_text()).repartitionByRange(
            "doc_id", left("text", lit(32))
        )
        chunks = shards.sortWithinPartitions("doc_id", "text").mapInArrow(
            encode_shard, _CHUNK_SCHEMA
        )
        chunks.write.options(**_CHUNK_FILE_OPTIONS).parquet(f"{path}/chunks")
        store = cls(spark, path)
        _build_chunk_index(store._chunks()).write.parquet(f"{path}/index")
        return store

    def index(self) -> DataFrame:
        """Read the chunk index."""
        return self.spark.read.parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``, including the end id.

        Only documents that span a chunk boundary are shuffled, to concatenate their pieces.
        """
        chunks = self._placed(self._chunks())
        single_chunk_docs = _pieces(chunks, whole=True).drop("piece_start")
        concat_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY piece_start)").alias(
            "ids"
        )
        return single_chunk_docs.unionByName(
            _pieces(chunks, whole=False)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(concat_ids)
        )

    def manifest(self) -> DataFrame:
        """Read back :meth:`documents`, replacing ``ids`` with its checksum, ``ids_crc32``."""
        return self.documents().select(
            "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
        )

    def ids_between(self, start: int, stop: int) -> DataFrame:
        """Return the ids at offsets ``[start, stop)`` as pieces with ``doc_id``, ``piece_start`` and ``ids``.

        Files are pruned using the index, and only chunks that overlap the range are decompressed.
        """
        overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
        files = [
            row.file
            for row in self.index().where(overlaps).select("file").distinct().collect()
        ]
        pieces = _pieces(self._placed(self._chunks(files)).where(overlaps))
        slice_start = greatest("piece_start", lit(start))
        id_bytes = _ID_TYPE.itemsize
        slice_length = (
            least(
                col("piece_start") + (length("ids") / id_bytes).cast("long"), lit(stop)
            )
            - slice_start
        )
        sliced_ids = substring(
            "ids",
            (slice_start - col("piece_start")) * id_bytes + 1,
            slice_length * id_bytes,
        )
        return pieces.where(slice_length > 0).select(
            "doc_id", slice_start.alias("piece_start"), sliced_ids.alias("ids")
        )

    def _chunks(self, files: Sequence[str] = ("",)) -> DataFrame:
        return self.spark.read.schema(_CHUNK_SCHEMA).parquet(
            *[f"{self.path}/chunks/{file}" for file in files]
        )

    def _placed(self, chunks: DataFrame) -> DataFrame:
        shard_offsets = (
            self.index()
            .where(col("offset") == 0)
            .select("shard", col("start").alias("base"))
        )
        return chunks.join(lookup_table(shard_offsets), "shard").withColumn(
            "start", col("base") + col("offset")
        )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in iter_text_slices(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(batch))),
        )


def _iter_blocks(
    documents: Iterable[tuple[int, np.ndarray]], block_size: int
) -> Iterator[tuple[int, np.ndarray, list[tuple]]]:
    """Yield each block's offset, its token ids, and the id, offset and length of every document that overlaps it."""
    block = np.empty(block_size, _ID_TYPE)
    offset = 0
    n_filled = 0
    doc_entries = []
    for doc_id, ids in documents:
        doc_entry = (doc_id, offset + n_filled, len(ids))
        while len(ids):
            piece = ids[: block_size - n_filled]
            ids = ids[block_size - n_filled :]
            block[n_filled : n_filled + len(piece)] = piece
            n_filled += len(piece)
            doc_entries.append(doc_entry)
            if n_filled == block_size:
                yield offset, block, doc_entries
                offset = offset + block_size
                n_filled = 0
                doc_entries = []
    if n_filled:
        yield offset, block[:n_filled], doc_entries


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's global offset without reading the planes. The window covers only one row per shard."""
    shard_sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("base"),
    )
    doc_ids = col("documents.doc_id")
    chunk_metadata = chunks.select(
        "shard",
        "offset",
        "n_ids",
        "n_bytes",
        element_at(doc_ids, 1).alias("first_doc_id"),
        element_at(doc_ids, -1).alias("last_doc_id"),
        col("_metadata.file_name").alias("file"),
    )
    joined = chunk_metadata.join(lookup_table(shard_offsets), "shard")
    return joined.select(
        (col("base") + col("offset")).alias("start"), *chunk_metadata.columns
    )


def _pieces(chunks: DataFrame, whole: bool | None = None) -> DataFrame:
    """Unpack chunks into per-document pieces. ``whole`` keeps complete (True), partial (False) or all (None) pieces."""
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA))

    def unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            ids = unpack_planes(chunk["planes"], chunk["plane_bits"], chunk["n_ids"])
            rows = []
            for doc_id, offset, n_tokens in map(dict.values, chunk["documents"]):
                local_offset = offset - chunk["offset"]
                piece = ids[max(local_offset, 0) : local_offset + n_tokens]
                start = chunk["start"] + local_offset
                if whole in (None, len(piece) == n_tokens):
                    rows.append(
                        (
                            doc_id,
                            start,
                            n_tokens,
                            max(start, chunk["start"]),
                            piece.tobytes(),
                        )
                    )
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return chunks.mapInArrow(unpack_chunks, _PIECE_SCHEMA)
