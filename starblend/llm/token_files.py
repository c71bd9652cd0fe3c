"""Read and write a tokenized corpus as frequency-ranked ids encoded with Stream VByte (Lemire et al., 2018).

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent ids take one byte. A rank takes
one to four little-endian bytes, and the lengths of every four ranks are packed into one control byte in a separate
stream. Readers use lookup tables to map control bytes to byte layouts and ranks back to ids.

Folder layout:

* `ranks.json`: token ids in descending order of frequency.
* `tokens-*.svb`: frames of complete documents. A frame contains a `FRAME_HEADER`, one `DOCUMENT` entry per document,
  the control bytes and the data bytes. Its ranks are zero-padded to a multiple of four.
* `manifest`: a Parquet table of the committed files and the offset of each file's first token. It is written last.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from starblend.llm.documents import clean_text
from starblend.llm.storage import (
    PendingFile,
    create_output_folder,
    open_file,
    commit_files,
)
from starblend.llm.texts import lengths_to_offsets
from starblend.llm.tokenizing import Encoder, load_vocabulary, broadcast_tokenizer
from starblend.llm.workers import Batches, map_batches
from starblend.operators.ordering import running_totals
from starblend.session import shuffle_partitions
from starblend.sources import files
from starblend.sources.scratch import temporary_tables

MAGIC = b"SVB1"
# Fields: magic bytes, document count, control byte count, data byte count and CRC-32 of the frame body.
FRAME_HEADER = struct.Struct("<4sIQQI")
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# Maps each control byte to a mask of the stored bytes among the 16 bytes of four 32-bit values.
_DATA_BYTE_MASKS = np.array(
    [
        [byte % 4 <= control >> byte // 4 * 2 & 3 for byte in range(16)]
        for control in range(256)
    ]
)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as Stream VByte control bytes and data bytes."""
    groups = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4)).reshape(
        -1, 4
    )
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    return control, groups.view(np.uint8).ravel().take(
        np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of `encode_values`, keeping the zero padding."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view("<u4")


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, list[int]]:
    documents = packed.to_pylist()
    return np.frombuffer(b"".join(documents), id_type), [
        len(ids) // id_type.itemsize for ids in documents
    ]


def _encode_frame(
    batch: pa.RecordBatch, rank_of: np.ndarray, id_type: np.dtype
) -> tuple[bytes, int]:
    ids, lengths = _unpack_ids(batch["ids"], id_type)
    documents = np.zeros(len(batch), DOCUMENT)
    documents["doc_id"], documents["n_tokens"] = (
        batch["doc_id"].fill_null(0).to_numpy(),
        lengths,
    )
    documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    control, data = encode_values(rank_of.take(ids))
    body = documents.tobytes() + control.tobytes() + data.tobytes()
    return FRAME_HEADER.pack(
        MAGIC, len(batch), len(control), len(data), zlib.crc32(body)
    ) + body, len(ids)


def _read_frames(
    file: pa.NativeFile, name: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Validate each frame and yield its document entries and decoded ranks."""
    while header := file.read(FRAME_HEADER.size):
        magic, n_docs, n_control, n_data, checksum = FRAME_HEADER.unpack(
            header.ljust(FRAME_HEADER.size)
        )
        ends = np.cumsum([n_docs * DOCUMENT.itemsize, n_control, n_data])
        if (
            magic != MAGIC
            or ends[-1] > file.size()
            or zlib.crc32(body := file.read(ends[-1])) != checksum
        ):
            raise OSError(f"{name} is damaged")
        documents, control, data = np.split(np.frombuffer(body, np.uint8), ends[:-1])
        yield documents.view(DOCUMENT), decode_values(control, data)


def _ids_by_frequency(tokenized: DataFrame, size: int, id_type: np.dtype) -> np.ndarray:
    """Sort all vocabulary ids by descending frequency, then by id. Only one count per id is collected to the driver."""

    def count_ids(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(_unpack_ids(batch["ids"], id_type)[0], minlength=size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_batches(tokenized.select("ids"), count_ids, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals.toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return np.argsort(-counts, kind="stable")


def _write_partition(
    folder_uri: str,
    rank_of: np.ndarray,
    id_type: np.dtype,
    file_bytes: int,
    batches: Batches,
) -> Batches:
    frames = (_encode_frame(batch, rank_of, id_type) for batch in batches)
    partition_id = TaskContext.get().partitionId()
    for file_index, first_frame in enumerate(frames):
        with PendingFile(
            folder_uri, f"tokens-{partition_id:06d}-{file_index:04d}", ".svb"
        ) as file:
            n_tokens = 0
            for frame, n_frame_tokens in chain([first_frame], frames):
                file.write(frame)
                n_tokens += n_frame_tokens
                if file.size >= file_bytes:
                    break
        yield pa.record_batch(
            {
                "part": [partition_id],
                "number": [file_index],
                "file": [file.name],
                "n_tokens": [n_tokens],
            }
        )


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    file_bytes: int = 1 << 28,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new folder in ascending `doc_id` order.

    Null texts are treated as empty. Rows with a null `doc_id` sort first, and rows with a duplicate `doc_id` are all
    written, ordered by content hash. Files roll over once they reach `file_bytes`. Texts are tokenized once (in parts
    if very long) and the raw text is never shuffled. Empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = load_vocabulary(tokenizer_bc.value).size
    id_type = load_vocabulary(tokenizer_bc.value).id_type
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    folder_uri = create_output_folder(spark, folder)
    end_id_bytes = np.array([end_id], id_type).tobytes()

    def tokenize(batches: Batches) -> Batches:
        encoder = Encoder(load_vocabulary(tokenizer_bc.value))
        for batch in batches:
            packed = [ids + end_id_bytes for ids in encoder.packed_ids(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    with temporary_tables(spark, compression="zstd") as materialize:
        texts = docs.select(col("doc_id").cast("long"), clean_text().alias("text"))
        tokenized = materialize(map_batches(texts, tokenize, "doc_id long, ids binary"))
        ranked_ids = _ids_by_frequency(tokenized, vocab_size, id_type)
        files.write_json(
            spark,
            f"{folder}/ranks.json",
            {"end_id": end_id, "ids": ranked_ids.tolist()},
        )
        id_to_rank = np.argsort(ranked_ids).astype(np.uint32)
        write_fn = partial(
            _write_partition, folder_uri, id_to_rank, id_type, file_bytes
        )
        sort_keys = col("doc_id"), xxhash64("ids")
        sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        file_stats = materialize(
            map_batches(
                sorted_docs,
                write_fn,
                "part long, number long, file string, n_tokens long",
            )
        )
        commit_files(file_stats, folder_uri)
        offsets = running_totals(
            file_stats,
            [],
            ["part", "number"],
            [shiftright("part", 8)],
            {"end": col("n_tokens")},
        )
        manifest = offsets.select(
            "file", (col("end") - col("n_tokens")).alias("start"), "n_tokens"
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` is an array, or binary little-endian 32-bit integers if `packed` is set. A corrupt file fails the read.
    """
    folder_uri = files.qualify_path(spark, folder)
    rank_to_id = np.array(files.read_json(spark, f"{folder}/ranks.json")["ids"], "<i4")

    def read_file(name: str, start: int, n_tokens: int) -> Batches:
        expected_end = start + n_tokens
        with open_file(folder_uri, name) as file:
            for documents, ranks in _read_frames(file, name):
                offsets, ids = lengths_to_offsets(
                    documents["n_tokens"]
                ), rank_to_id.take(ranks)
                if packed:
                    ids = pa.array(
                        [
                            ids[first:last].tobytes()
                            for first, last in zip(offsets, offsets[1:])
                        ]
                    )
                else:
                    ids = pa.ListArray.from_arrays(offsets, ids)
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                )
                starts, start = start + offsets[:-1], start + offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )
        if start != expected_end:
            raise OSError(f"{name} is damaged")

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["start"], entry["n_tokens"])

    manifest = spark.read.schema("file string, start long, n_tokens long").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartitionByRange(shuffle_partitions(spark), "start")
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        repartitioned,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )
