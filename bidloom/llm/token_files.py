"""Binary files for a tokenised corpus: one token id array each, with Elias-Fano document boundaries.

    header | token ids, 16 or 32 bits each | boundaries | doc_ids relative to the first | a zero byte

All numbers are little-endian. Boundaries and doc_ids are Elias-Fano encoded, so the index takes a byte
or two per document instead of sixteen, and a trainer that memory-maps a file can locate any document
with two select operations. The directory's `_manifest` table records the file order and each file's
global token offset.

    write_token_files(docs, "tokens/", "tokenizer.json", end_id=2)
    with_global_offsets(read_token_files(spark, "tokens/"), "tokens/")
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidloom.llm import elias_fano
from bidloom.llm.batches import Batches, run_slices, split_batches
from bidloom.llm.binary_files import read_binary_files, write_binary_files
from bidloom.llm.buffers import from_buffer
from bidloom.llm.byte_level_ids import ByteLevelEncoder
from bidloom.llm.columns import sanitized_text
from bidloom.operators.running import running_totals
from bidloom.storage.scratch import materialize

SUFFIX = ".tokens"
FILE_BYTES = 16 * 2**20

_MAGIC = b"EFTOKEN1"
_HEADER_FORMAT = "<8sQQqIII4x"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Upper bound on the bytes that one document adds to the boundary and doc_id indexes.
_INDEX_BYTES = 16
_DOCUMENTS_PER_BATCH = 2048
_TEXT_BYTES_PER_BATCH = 2**21


class TokenFileHeader(NamedTuple):
    """Token file header. `part` orders the files, and the first `nameless` documents have a null doc_id."""

    magic: bytes
    part: int
    tokens: int
    first_doc_id: int
    documents: int
    nameless: int
    id_bytes: int

    @classmethod
    def read(cls, buffer) -> TokenFileHeader:
        """Parse the header from `buffer`, raising ValueError if it is not a token file."""
        if len(buffer) < _HEADER_BYTES or bytes(buffer[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("this is not a token file")
        return cls(*struct.unpack_from(_HEADER_FORMAT, buffer))


class TokenFile:
    """Token file reader over any buffer, such as a memory map. `file[i]` returns document i's token ids."""

    def __init__(self, buffer) -> None:
        self.header = header = TokenFileHeader.read(buffer)
        self.ids = np.frombuffer(
            buffer, f"<u{header.id_bytes}", header.tokens, _HEADER_BYTES
        )
        self._boundaries = elias_fano.EliasFano(buffer, _HEADER_BYTES + self.ids.nbytes)
        self._doc_ids = elias_fano.EliasFano(buffer, self._boundaries.end)

    def __len__(self) -> int:
        return self.header.documents

    def __getitem__(self, index: int) -> np.ndarray:
        start, end = self.boundaries(index, index + 1)
        return self.ids[start:end]

    def boundaries(self, start: int, stop: int) -> np.ndarray:
        """Return the offsets in `ids` of documents [start, stop), plus the end offset of the last one."""
        return self._boundaries.select(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the doc_ids of documents [start, stop)."""
        indices = np.arange(start, stop) - self.header.nameless
        non_null_ids = (
            self._doc_ids.select(indices[indices >= 0]).view(np.int64)
            + self.header.first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )

    def find(self, doc_id: int) -> range:
        """Return the indices of the documents with this doc_id: none, one, or several if it is duplicated."""

        def count_up_to(max_doc_id: int) -> int:
            delta = max_doc_id - self.header.first_doc_id
            n_non_null = (
                self._doc_ids.rank(np.array([delta], np.uint64))[0] if delta >= 0 else 0
            )
            return self.header.nameless + n_non_null

        return range(count_up_to(doc_id - 1), count_up_to(doc_id))

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document index for each position in `ids`, to mask or trace a training window."""
        if ((positions < 0) | (positions >= len(self.ids))).any():
            raise IndexError(f"the file has {len(self.ids)} ids")
        return self._boundaries.rank(positions) - 1


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new directory in ascending doc_id order.

    Files roll over at about `file_bytes`, and each task buffers one file at a time.
    `tokenizer_path` is read on the driver and its contents are sent to the executors.

    Null or empty text is encoded as just `end_id`, and a document is never split across files. Every
    row is a separate document. Null doc_ids sort first, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces a directory with no token files.
    """
    if not 0 <= end_id < 2**32 or file_bytes < 1:
        raise ValueError(
            "the end id must fit 32 bits, and a file needs a positive size"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    rows = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    # Break ties by input partition id so that identical rows also spread across range partitions.
    partitioned = rows.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    encode = partial(
        _encode,
        definition=definition,
        end_id=end_id,
        id_type=id_type,
        file_bytes=file_bytes,
    )
    files = partitioned.sortWithinPartitions(sort_keys).mapInArrow(
        encode, "content binary"
    )
    write_binary_files(files, path, SUFFIX)
    _list_file_offsets(docs.sparkSession, path).write.parquet(f"{path}/_manifest/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (file, offset, doc_id, n_tokens, ids) for each document in a directory of token files.

    `offset` is the document's token offset in its file. `ids` holds its token ids as little-endian
    uint32 values. An empty directory produces no rows, and a file in another format fails the job.
    """
    schema = "file string, offset long, doc_id long, n_tokens long, ids binary"
    return _files(spark, path).mapInArrow(_decode_token_files, schema)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read (file, documents, tokens, start) per file. The manifest is written last, so it marks a complete write."""
    return spark.read.parquet(f"{path}/_manifest/files")


def audit_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, problem) for each file "missing" from the directory or "unlisted" in its manifest.

    `read_token_files` reads whichever files it finds, so run this after copying a directory. Only file
    names are checked. A directory that matches its manifest produces no rows, even if it has no files.
    """
    expected = read_manifest(spark, path).select(
        "file", F.lit("missing").alias("problem")
    )
    actual = _files(spark, path).select("file", F.lit("unlisted").alias("problem"))
    return expected.join(actual, "file", "left_anti").union(
        actual.join(expected, "file", "left_anti")
    )


def with_global_offsets(documents: DataFrame, path: str) -> DataFrame:
    """Add `start`, each document's token offset in the whole corpus, from its file and offset.

    Drop or hash `ids` first if they aren't needed: with very many files, the join requires a shuffle.
    """
    files = read_manifest(documents.sparkSession, path).select("file", "start")
    return (
        documents.drop("start")
        .join(files, "file")
        .withColumn("start", F.col("start") + F.col("offset"))
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    file_name = F.substring_index("path", "/", -1).alias("file")
    return read_binary_files(spark, path, SUFFIX).select(file_name, "content")


def _list_file_offsets(spark: SparkSession, path: str) -> DataFrame:
    def parse_headers(batches: Batches) -> Batches:
        for batch in batches:
            _, part, tokens, _, documents, *_ = zip(
                *map(TokenFileHeader.read, batch["head"].to_pylist())
            )
            yield pa.record_batch(
                dict(file=batch["file"], part=part, documents=documents, tokens=tokens)
            )

    headers = _files(spark, path).select(
        "file", F.substring("content", 1, _HEADER_BYTES).alias("head")
    )
    metadata = headers.mapInArrow(
        parse_headers, "file string, part long, documents long, tokens long"
    )
    files = materialize(metadata, "files")
    cumulative = running_totals(files, [], ["part"], reached=F.col("tokens"))
    return cumulative.selectExpr(
        "file", "documents", "tokens", "reached - tokens AS start"
    )


def _encode(
    batches: Batches, definition: str, end_id: int, id_type: np.dtype, file_bytes: int
) -> Batches:
    def iter_chunks() -> Iterator[tuple]:
        """Yield (file number, doc_ids, lengths, ids) for each run of documents in the same batch and file."""
        encoder, bytes_written = None, 0
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoder = encoder or ByteLevelEncoder(definition)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            byte_offsets = (
                bytes_written
                + id_type.itemsize * bounds
                + _INDEX_BYTES * np.arange(len(bounds))
            )
            file_numbers = byte_offsets[:-1] // file_bytes
            bytes_written = byte_offsets[-1]
            for rows in run_slices(file_numbers):
                offsets = bounds[rows.start : rows.stop + 1]
                yield file_numbers[rows.start], batch["doc_id"][rows], np.diff(
                    offsets
                ), ids[offsets[0] : offsets[-1]]

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    first_part = TaskContext.get().partitionId() << 32
    for part, (_, chunks) in enumerate(
        groupby(iter_chunks(), itemgetter(0)), first_part
    ):
        _, doc_ids, lengths, ids = zip(*chunks)
        content = _serialize_token_file(
            part,
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(ids),
        )
        yield pa.record_batch({"content": [content]})


def _serialize_token_file(
    part: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    header = TokenFileHeader(
        _MAGIC,
        part,
        len(ids),
        first_doc_id,
        len(doc_ids),
        doc_ids.null_count,
        ids.itemsize,
    )
    index_arrays = np.r_[0, lengths.cumsum()], (non_null_ids - first_doc_id).view(
        np.uint64
    )
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, *header),
            ids,
            *map(elias_fano.encode, index_arrays),
        ]
    )


def _decode_token_files(batches: Batches) -> Batches:
    for batch in batches:
        for file_name, content in zip(batch["file"], batch["content"]):
            file = TokenFile(content.as_buffer())
            for start in range(0, len(file), _DOCUMENTS_PER_BATCH):
                stop = min(start + _DOCUMENTS_PER_BATCH, len(file))
                bounds = file.boundaries(start, stop)
                ids = file.ids[bounds[0] : bounds[-1]].astype("<u4")
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file_name, stop - start),
                        "offset": bounds[:-1],
                        "doc_id": file.doc_ids(start, stop),
                        "n_tokens": np.diff(bounds),
                        "ids": from_buffer(ids, bounds - bounds[0]),
                    }
                )
