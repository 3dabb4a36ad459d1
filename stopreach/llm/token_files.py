"""Write documents as a single token id stream, sharded into files with Elias-Fano encoded document boundaries.

A folder contains ``files/*.tokens`` and the Parquet table ``manifest``, which lists each ``file`` with its
``n_documents``, ``n_tokens`` and ``first_token`` offset. The manifest is written last, and unlisted files are ignored.

Each file is little-endian and consists of:

1. the header (``_HEADER_FORMAT``), which includes the section lengths;
2. the concatenated token ids of its documents, 2 or 4 bytes each, so that a trainer can memory-map them;
3. the low bits, high bits and select index of the document boundaries;
4. the ``doc_id``s, bit-packed as offsets from their minimum, followed by a null bitmap.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.llm.elias_fano import EliasFano, pack_bits, unpack_bits
from stopreach.llm.tasks import WorkerBroadcast, iter_chunks
from stopreach.llm.tokenizing import TextEncoder
from stopreach.llm.words import lengths_to_offsets
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.session import task_count
from stopreach.sources import files
from stopreach.sources.named_files import open_folder, write_file_atomically

# Roll over to a new file after the document that reaches either limit: bytes of token ids or document count.
FILE_BYTES = 32 << 20
FILE_DOCUMENTS = 1 << 18

_MAGIC = b"EFTOKEN1"
# Magic, bytes per token id, low-bit width, doc_id bit width, document count, minimum doc_id, and section lengths.
_HEADER_FORMAT = "<8sBBBxIq6Q"
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
# Approximate batch sizes within a task: bytes of text when encoding, tokens when reading.
_ENCODE_BATCH_BYTES = 3 << 20
_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    order_by: Sequence[str] = ("doc_id",),
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize each text, append the end token, write the ids to a new ``folder``, and return the manifest.

    The stream is sorted ascending by ``order_by``, with nulls last and ties broken by a hash of the text. Every row
    is written, including duplicates. A null or empty text yields only the end token, a null ``doc_id`` round-trips
    as null, and empty input produces an empty manifest. Task retries write identical files.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"Token files need a new folder, and {folder} exists.")
    sort_keys = {f"key_{i}": F.col(name) for i, name in enumerate(order_by)}
    # The source partition id breaks ties between duplicates of a document.
    sort_keys |= {
        "variant": F.xxhash64("text"),
        "doc_id": F.col("doc_id").cast("bigint"),
        "origin": F.spark_partition_id(),
    }
    keyed_docs = docs.select(
        "text", *[key.alias(name) for name, key in sort_keys.items()]
    )
    sorted_docs = keyed_docs.orderBy(*map(F.asc_nulls_last, sort_keys)).select(
        "doc_id", "text"
    )

    broadcast_encoder = WorkerBroadcast(spark, encoder)
    write = partial(
        _write_partition,
        uri=files.full_uri(spark, folder),
        encoder=broadcast_encoder,
        file_bytes=file_bytes,
    )
    file_stats = prepare_ordered_rows(
        sorted_docs.mapInArrow(write, _MANIFEST_SCHEMA), [], ["file"]
    )
    broadcast_encoder.destroy()
    file_stats.with_total_before(
        "first_token", F.col("n_tokens")
    ).frame().write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per token file."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, first_token bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the stream, ``n_tokens``, ``ids`` and ``file``.

    ``ids`` contains little-endian unsigned 32-bit integers, regardless of the stored width.
    """
    read = partial(_read_files, uri=files.full_uri(spark, folder))
    manifest = read_manifest(spark, folder).repartition(task_count(spark))
    return manifest.mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary, file string"
    )


class TokenFile:
    """A reader that lazily decodes the documents in one token file. ``content`` may be bytes or a memory map."""

    def __init__(self, content: bytes):
        magic, id_bytes, low_width, self._id_width, n_docs, self._least_id, *lengths = (
            struct.unpack_from(_HEADER_FORMAT, content)
        )
        offsets = struct.calcsize(_HEADER_FORMAT) + lengths_to_offsets(
            np.array(lengths)
        )
        if magic != _MAGIC or len(content) != offsets[-1]:
            raise ValueError("This is not a complete token file.")
        ids, low, high, samples, self._doc_ids, self._nulls = (
            memoryview(content)[start:stop] for start, stop in zip(offsets, offsets[1:])
        )
        self.ids = np.frombuffer(ids, f"<u{id_bytes}")
        self.boundaries = EliasFano(n_docs + 1, low_width, low, high, samples)

    def __len__(self) -> int:
        return self.boundaries.n - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return one document's token ids, located with an Elias-Fano select query."""
        start, stop = self.boundaries.values(index, index + 2)
        return self.ids[start:stop]

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        doc_ids = (
            unpack_bits(self._doc_ids, self._id_width, 0, len(self)) + self._least_id
        )
        return pa.array(
            doc_ids, mask=unpack_bits(self._nulls, 1, 0, len(self)).astype(bool)
        )


def serialize_token_file(
    doc_ids: pa.Array, documents: list[bytes], id_bytes: int
) -> list[bytes]:
    """Serialize encoded documents into the byte chunks that make up a token file."""
    boundaries = EliasFano.encode(
        lengths_to_offsets(np.array([len(ids) // id_bytes for ids in documents]))
    )
    min_doc_id = pc.min(doc_ids).as_py() or 0
    doc_id_offsets = (doc_ids.fill_null(min_doc_id).to_numpy() - min_doc_id).view(
        np.uint64
    )
    doc_id_width = int(doc_id_offsets.max()).bit_length()
    sections = [
        boundaries.low,
        boundaries.high,
        boundaries.samples,
        pack_bits(doc_id_offsets, doc_id_width),
        pack_bits(doc_ids.is_null().to_numpy(zero_copy_only=False), 1),
    ]
    widths = id_bytes, boundaries.low_width, doc_id_width
    lengths = sum(map(len, documents)), *map(len, sections)
    return [
        struct.pack(
            _HEADER_FORMAT, _MAGIC, *widths, len(documents), min_doc_id, *lengths
        ),
        *documents,
        *sections,
    ]


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    encoder: WorkerBroadcast[TextEncoder],
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    id_bytes = encoder.value.id_bytes
    for file_index, (doc_ids, documents) in enumerate(
        _encode_file_groups(batches, encoder.value, file_bytes)
    ):
        name = f"files/{TaskContext.get().partitionId():08d}-{file_index:06d}.tokens"
        write_file_atomically(
            open_folder(uri),
            name,
            *serialize_token_file(pa.array(doc_ids, pa.int64()), documents, id_bytes),
        )
        n_tokens = sum(map(len, documents)) // id_bytes
        yield pa.record_batch(
            {"file": [name], "n_documents": [len(documents)], "n_tokens": [n_tokens]}
        )


def _encode_file_groups(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, file_bytes: int
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Yield the ``doc_id``s and encoded documents for each output file."""
    doc_ids, documents, n_bytes = [], [], 0
    for chunk in iter_chunks(batches, _ENCODE_BATCH_BYTES):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            doc_ids.append(doc_id)
            documents.append(ids)
            n_bytes += len(ids)
            if n_bytes >= file_bytes or len(documents) == FILE_DOCUMENTS:
                yield doc_ids, documents
                doc_ids, documents, n_bytes = [], [], 0
    if documents:
        yield doc_ids, documents


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_folder(uri).open_input_file(entry["file"]) as stream:
            file = TokenFile(stream.read())
        doc_ids = file.doc_ids()
        offsets = file.boundaries.values(0, len(file) + 1)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _READ_BATCH_TOKENS, prepend=-1)
        )
        for batch_start, batch_stop in zip(
            batch_starts, [*batch_starts[1:], len(file)]
        ):
            starts, stops = (
                offsets[batch_start:batch_stop],
                offsets[batch_start + 1 : batch_stop + 1],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[batch_start:batch_stop],
                    "start": entry["first_token"] + starts,
                    "n_tokens": stops - starts,
                    "ids": [
                        file.ids[start:end].astype("<u4").tobytes()
                        for start, end in zip(starts, stops)
                    ],
                    "file": pa.repeat(entry["file"], len(starts)),
                }
            )
