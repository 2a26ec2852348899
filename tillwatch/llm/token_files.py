"""Binary files of Simple-8b encoded token ids, with random access for training jobs.

Reading a directory's files in filename order yields the documents sorted by id.
All numbers are little-endian. Each file has the following sections:

=========  ==========================================================================================
words      the 64-bit words of all blocks
escapes    the escaped ids of all blocks, 16 bits each if the vocabulary fits, otherwise 32
offsets    the word and escape offsets of each block, followed by the end offsets, 64 bits each
documents  each document's id and token count, 64 bits each, and a one-byte null flag for the id
trailer    the word, escape, id and document counts, the bytes per escape, and the magic ``SIMPLE8B``
=========  ==========================================================================================
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from tillwatch.llm.batches import binary_array, lengths_to_offsets, split_batches
from tillwatch.llm.columns import cast_id_to_long, sanitize_utf8
from tillwatch.llm.simple8b import IDS_PER_BLOCK, pack_blocks, unpack_blocks
from tillwatch.llm.task_files import (
    list_files,
    create_output_dir,
    open_file,
    open_atomic_writer,
)
from tillwatch.llm.tokenizing import Encoder, broadcast_vocabulary
from tillwatch.sources.scratch import materialize

_MAGIC = b"SIMPLE8B"
_TRAILER = "<5q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_WORD = np.dtype("<u8")
_OFFSETS = np.dtype([("words", "<i8"), ("escapes", "<i8")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")])
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, ids_per_file: int = 1 << 27
) -> DataFrame:
    """Encode each row with the vocabulary file ``tokenizer``, append ``end_id``, and write token files to ``path``.

    The output directory must be new or empty. Returns each ``file`` with its ``documents`` and ``tokens`` counts.
    Files roll over at the first batch boundary after reaching ``ids_per_file`` ids; documents are never split
    or truncated. A null or empty text is encoded as just ``end_id``. Null ids sort last, rows with the same id
    are ordered by text hash, and duplicate rows are all written. Other columns are ignored, and empty input
    produces an empty directory.
    """
    spark = docs.sparkSession
    folder = create_output_dir(spark, path)
    vocabulary = broadcast_vocabulary(spark, tokenizer)
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    rows = docs.select(cast_id_to_long(), "text", xxhash64("text").alias("text_hash"))
    sorted_docs = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_utf8().alias("text"))
    )
    write = partial(
        _write_files,
        folder=folder,
        vocabulary=vocabulary,
        end_id=end_id,
        ids_per_file=ids_per_file,
    )
    return materialize(
        sorted_docs.mapInArrow(write, "file string, documents bigint, tokens bigint")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files under ``path`` into one row per document.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (packed 32-bit little-endian).
    """
    files = list_files(spark, path, "*.s8b").mapInArrow(
        _count_ids, "path string, n_ids bigint"
    )
    # Safe to collect to the driver: one small row per file, comparable to Spark's own file listing.
    listing = files.toArrow().sort_by("path")
    file_offsets = listing.append_column(
        "start", pa.array(lengths_to_offsets(listing["n_ids"].to_numpy())[:-1])
    )
    partitioned_files = spark.createDataFrame(file_offsets).repartitionByRange(
        max(len(file_offsets), 1), "start"
    )
    return partitioned_files.mapInArrow(
        _read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for the token ids in an open file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer = file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        n_words, n_escapes, self.n_ids, self._n_documents, escape_bytes, _ = (
            struct.unpack(_TRAILER, trailer)
        )
        self._escape_type = np.dtype(f"<u{escape_bytes}")
        self._escapes_at = n_words * _WORD.itemsize
        self._offsets_at = self._escapes_at + n_escapes * escape_bytes

    def documents(self) -> np.ndarray:
        """Return the ``doc_id``, ``n_tokens`` and ``is_null`` of each document."""
        return self._section(
            self._file.size() - _TRAILER_BYTES, _DOCUMENT, -self._n_documents, 0
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"The file holds {self.n_ids} ids, not those from {start} to {stop}"
            )
        start_block = start // IDS_PER_BLOCK
        end_block = -(-stop // IDS_PER_BLOCK)
        bounds = self._section(self._offsets_at, _OFFSETS, start_block, end_block + 1)[
            [0, -1]
        ]
        words = self._section(0, _WORD, *bounds["words"])
        escapes = self._section(self._escapes_at, self._escape_type, *bounds["escapes"])
        return unpack_blocks(words, escapes)[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]

    def _section(
        self, offset: int, dtype: np.dtype, start: int, stop: int
    ) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(
                (stop - start) * dtype.itemsize, offset + start * dtype.itemsize
            ),
            dtype,
        )


class _FileWriter:
    """Streams packed words to a file and buffers the smaller sections until ``finish`` is called."""

    def __init__(self, stream: pa.NativeFile, max_token_id: int) -> None:
        self._stream = stream
        self._escape_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._unpacked = np.empty(0, np.uint32)
        self._escapes = []
        self._sizes = [np.zeros((1, 2), np.int64)]
        self._documents = []
        self.n_ids = self.n_documents = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            token_counts,
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT))
        self.n_ids += len(token_ids)
        self.n_documents += len(token_counts)
        buffered_ids = np.concatenate([self._unpacked, token_ids])
        full_blocks, self._unpacked = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % IDS_PER_BLOCK]
        )
        self._pack(full_blocks)

    def finish(self) -> None:
        self._pack(self._unpacked)
        offsets = np.cumsum(np.concatenate(self._sizes), axis=0, dtype="<i8")
        for section in (*self._escapes, offsets, *self._documents):
            self._stream.write(section.tobytes())
        totals = (*offsets[-1], self.n_ids, self.n_documents)
        self._stream.write(
            struct.pack(_TRAILER, *totals, self._escape_type.itemsize, _MAGIC)
        )

    def _pack(self, token_ids: np.ndarray) -> None:
        blocks = pack_blocks(token_ids, self._escape_type)
        self._stream.write(blocks.words.tobytes())
        self._escapes.append(blocks.escapes)
        self._sizes.append(blocks.sizes)


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    ids_per_file: int,
) -> Iterator[pa.RecordBatch]:
    batch_iter, encoder = split_batches(batches), None
    for file_index, first_batch in enumerate(batch_iter):
        encoder = encoder or Encoder(vocabulary.value, end_id)
        uri = f"{folder}/tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}.s8b"
        with open_atomic_writer(uri) as stream:
            writer = _FileWriter(stream, encoder.largest_id)
            for batch in chain([first_batch], batch_iter):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
                if writer.n_ids >= ids_per_file:
                    break
            writer.finish()
        yield pa.record_batch(
            {"file": [uri], "documents": [writer.n_documents], "tokens": [writer.n_ids]}
        )


def _count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            yield pa.record_batch({"path": [path], "n_ids": [TokenFile(file).n_ids]})


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(entry["path"]) as file:
            token_file = TokenFile(file)
            documents = token_file.documents()
            offsets = lengths_to_offsets(documents["n_tokens"])
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _IDS_PER_READ, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, len(documents)]):
                batch_docs, bounds = documents[start:end], offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            batch_docs["doc_id"].copy(),
                            mask=batch_docs["is_null"].copy(),
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": binary_array(
                            token_file.read(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }
                )
