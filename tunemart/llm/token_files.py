"""Read and write a tokenized corpus as compressed binary files, sorted by ascending ``doc_id``.

    <path>/files/*.tok   blocks encoded by `range_coder`, then a table of contents and a trailer
    <path>/manifest      Parquet: each file's name, document count, token count, and global ``start`` token offset

The table of contents is an Arrow stream with the id and length of each document, and the size of each block. A
reader can therefore fetch any range of ids by decoding only the blocks that overlap it. The manifest is written last,
and files that it does not list are not part of the corpus.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.execution import shuffle_partitions, staging_table
from tunemart.llm.batches import (
    BATCH_BYTES,
    sizes_to_bounds,
    unflatten_bytes,
    prepare_workers,
    iter_text_slices,
    sanitized_text,
)
from tunemart.llm.files import TaskFolder, create_output_folder
from tunemart.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from tunemart.llm.spreading import with_offsets
from tunemart.llm.vocabulary import load_vocabulary

IDS_PER_BLOCK = 4096
IDS_PER_FILE = 8 << 20
BLOCKS_PER_BATCH = 4096
DOCUMENTS_PER_BATCH = 512

_MAGIC = b"TOK2"  # Bump when the coder's model changes, since a different model would decode different ids.
_TRAILER = struct.Struct(
    "<QII4s"
)  # Size and checksum of the table of contents, ids per block, magic.
_WRITTEN_FILES_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "before": pa.int64(),
    }
)


def write_token_files(
    documents: DataFrame,
    path: str,
    vocab_path: str,
    eos_id: int,
    ids_per_block: int = IDS_PER_BLOCK,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize every row, append `eos_id`, and write the ids to a new directory at `path`.

    Files roll over after `ids_per_file` ids, but only at a document boundary. Null or empty text produces only
    `eos_id`. Rows with a null id come first. Rows with duplicate ids are all written, ordered by a hash of the text.
    Other columns are ignored, and an empty table produces a corpus with no token files.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    create_output_folder(spark, path, "files")
    folder = TaskFolder(spark, f"{path}/files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for index, (doc_ids, lengths, ids) in enumerate(
            _tokenize_batches(batches, vocab_path, eos_id, ids_per_file)
        ):
            name = _write_file(
                folder,
                f"tokens-{partition_id:06}-{index:04}",
                doc_ids,
                lengths,
                ids,
                ids_per_block,
            )
            yield pa.record_batch(
                [[partition_id], [name], [len(lengths)], [len(ids)], [offset]],
                _WRITTEN_FILES_SCHEMA,
            )
            offset += len(ids)

    sort_keys = [F.col("doc_id"), F.col("tie")]
    keyed = documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("tie"),
        sanitized_text(),
    )
    sorted_docs = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "task int, file string, n_documents bigint, n_tokens bigint, before bigint"
    with staging_table(sorted_docs.mapInArrow(write_partition, schema)) as files:
        offsets = with_offsets(
            files.groupBy("task").agg(F.sum("n_tokens").alias("ids")),
            "task",
            "ids",
            "offset",
        )
        start = (F.col("offset") + F.col("before")).alias("start")
        files.join(offsets, "task").select(
            "file", "n_documents", "n_tokens", start
        ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    prepare_workers(spark)
    folder = TaskFolder(spark, f"{path}/files")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with folder.open(entry["file"]) as source:
                token_file = TokenFile(source)
                ids = unflatten_bytes(
                    token_file.read_ids().astype("<u4", copy=False),
                    4 * token_file.bounds,
                )
            starts = entry["start"] + token_file.bounds[:-1]
            lengths = np.diff(token_file.bounds)
            table = pa.table(
                [token_file.doc_ids, starts, lengths, ids.cast(pa.binary())],
                column_names,
            )
            yield from table.to_batches(DOCUMENTS_PER_BATCH)

    column_names = ["doc_id", "start", "n_tokens", "ids"]
    manifest = spark.read.schema("file string, start bigint").parquet(
        f"{path}/manifest"
    )
    partitioned = manifest.repartitionByRange(shuffle_partitions(spark), "start")
    return partitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. Document ``doc_ids[i]`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, source: pa.NativeFile) -> None:
        toc_end = source.size() - _TRAILER.size
        size, checksum, self._ids_per_block, magic = _TRAILER.unpack(
            source.read_at(_TRAILER.size, toc_end)
        )
        if (
            magic != _MAGIC
            or size > toc_end
            or zlib.crc32(toc := source.read_at(size, toc_end - size)) != checksum
        ):
            raise CorruptBlockError("the table of contents of a token file is damaged")
        doc_ids, lengths, block_sizes = (
            column.values for column in pa.ipc.open_stream(toc).read_next_batch()
        )
        self.doc_ids = doc_ids
        self.bounds = sizes_to_bounds(lengths.to_numpy())
        self._source = source
        self._block_bounds = sizes_to_bounds(block_sizes.to_numpy())

    def read_ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Read the token ids from position `start` (inclusive) to `end` (exclusive)."""
        end = int(self.bounds[-1] if end is None else min(end, self.bounds[-1]))
        start_block = start // self._ids_per_block
        end_block = -(-end // self._ids_per_block)
        decoded = [np.empty(0, np.uint32)]
        for block in range(start_block, end_block, BLOCKS_PER_BATCH):
            byte_offsets = self._block_bounds[
                block : min(block + BLOCKS_PER_BATCH, end_block) + 1
            ]
            data = self._source.read_at(
                byte_offsets[-1] - byte_offsets[0], byte_offsets[0]
            )
            decoded += decode_blocks(
                unflatten_bytes(data, byte_offsets - byte_offsets[0]).to_pylist()
            )
        token_offset = start_block * self._ids_per_block
        return np.concatenate(decoded)[start - token_offset : end - token_offset]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocab_path: str, eos_id: int, ids_per_file: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize the batches and yield the document ids, document lengths and token ids for each output file."""

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, ids = zip(*pending)
        pending.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    pending: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    for batch in batches:
        for row_offset, texts in iter_text_slices(
            batch["text"], min(ids_per_file, BATCH_BYTES)
        ):
            ids, bounds = load_vocabulary(vocab_path).encode(texts, eos_id)
            downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
            # Copy the document ids, since a slice would keep the batch's texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"].slice(row_offset, len(texts))])
            pending.append((doc_ids, np.diff(bounds), downcast_ids))
            if sum(len(chunk) for _, _, chunk in pending) >= ids_per_file:
                yield flush()
    if pending:
        yield flush()


def _write_file(
    folder: TaskFolder,
    stem: str,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
    ids_per_block: int,
) -> str:
    blocks = np.split(ids, range(ids_per_block, len(ids), ids_per_block))
    with folder.create(stem, ".tok") as writer:
        block_sizes = [
            writer.append(encoded_block)[1]
            for start in range(0, len(blocks), BLOCKS_PER_BATCH)
            for encoded_block in encode_blocks(blocks[start : start + BLOCKS_PER_BATCH])
        ]
        columns = {
            "doc_ids": doc_ids,
            "lengths": pa.array(lengths),
            "block_sizes": pa.array(block_sizes),
        }
        toc = pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, toc.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_table(toc)
        toc_bytes = sink.getvalue().to_pybytes()
        writer.append(
            toc_bytes
            + _TRAILER.pack(
                len(toc_bytes), zlib.crc32(toc_bytes), ids_per_block, _MAGIC
            )
        )
    return writer.name
