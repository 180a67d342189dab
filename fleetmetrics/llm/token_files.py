"""Documents as token ids in seekable files.

``write_tokens`` encodes documents in ascending ``doc_id`` order into shard files. A shard
is a run of independent Zstandard frames of little-endian unsigned 32-bit ids, followed by
a seek table in the Zstandard seekable format: each frame's compressed size, plain size and
checksum (the low half of its XXH64). Any Zstandard tool can decompress a whole shard; a
reader that wants some documents decompresses only the frames that hold them.

Beside the shards lies a Parquet index with the shard, offset and length of every document.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.llm import words
from fleetmetrics.llm.vocabulary import tokenizer_file, word_encoder
from fleetmetrics.sources.workdir import run_folder

FRAME_IDS = 1 << 18
END_ID = 1

# Marks of the public Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80

INDEX_SCHEMA = "doc_id long, shard string, shard_no long, offset long, n_tokens long"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("/" + folder[5:].lstrip("/") if folder.startswith("file:") else folder)


class ShardWriter:
    """Appends ids to one shard file; the file gets its name only when it is complete."""

    def __init__(self, folder: str, name: str, level: int = 3):
        self._fs, path = _open_folder(folder)
        self._path, self._part = f"{path}/{name}", f"{path}/.{name}.part"
        self._file = self._fs.open_output_stream(self._part)
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._table: list[tuple[int, int, int]] = []
        self._held, self._n_held = [], 0

    def append(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._n_held += len(ids)
        if self._n_held >= FRAME_IDS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self._held) if self._held else np.zeros(0, np.uint32)
        whole = len(ids) if last else len(ids) // FRAME_IDS * FRAME_IDS
        for start in range(0, whole, FRAME_IDS):
            plain = ids[start : min(whole, start + FRAME_IDS)].astype("<u4").tobytes()
            frame = self._compress(plain)
            self._file.write(frame)
            self._table.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self._held, self._n_held = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        self._flush(last=True)
        table = b"".join(struct.pack("<III", *entry) for entry in self._table)
        table += struct.pack("<IBI", len(self._table), CHECKSUMS, SEEKABLE_MAGIC)
        self._file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._file.close()
        self._fs.move(self._part, self._path)


class ShardReader:
    """Reads ranges of ids from one shard, decompressing only the frames they touch."""

    def __init__(self, folder: str, name: str):
        files, path = _open_folder(folder)
        self._file = files.open_input_file(f"{path}/{name}")
        size = self._file.size()
        frames, flags, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{name} does not end with a seek table with checksums")
        table = np.frombuffer(self._file.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3)
        self._at = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        self._ids_before = np.concatenate([[0], np.cumsum(table[:, 1], dtype=np.int64)]) // 4
        self._checksums = table[:, 2]
        self._last = (-1, np.zeros(0, np.uint32))

    def _frame(self, k: int) -> np.ndarray:
        if self._last[0] != k:
            plain = zstandard.ZstdDecompressor().decompress(self._file.read_at(int(self._at[k + 1] - self._at[k]), int(self._at[k])))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self._checksums[k]:
                raise ValueError(f"frame {k} fails its checksum")
            self._last = (k, np.frombuffer(plain, "<u4"))
        return self._last[1]

    def read(self, offset: int, count: int) -> np.ndarray:
        parts, end = [], offset + count
        k = int(np.searchsorted(self._ids_before, offset, side="right")) - 1
        while offset < end:
            stop = min(end, int(self._ids_before[k + 1]))
            parts.append(self._frame(k)[offset - self._ids_before[k] : stop - self._ids_before[k]])
            offset, k = stop, k + 1
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def close(self) -> None:
        self._file.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write every document of ``docs`` to shards in ``folder`` and return their index.

    ``folder`` must be one that every executor reaches. The index has a row per document:
    ``doc_id, shard, shard_no, offset, n_tokens, start``, where ``offset`` counts ids inside
    the shard and ``start`` the ids of all documents before it. Null and empty texts hold
    the end id alone; null ids come first; repeated ids stand in the order of their texts.
    A task that runs again writes a new file, and the index names only finished ones.
    """
    files, path = _open_folder(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(tokenizer), TaskContext.get().partitionId()
        name, writer, offset = f"tokens-{number:06d}-{uuid.uuid4().hex}.zst", None, 0
        for batch in words.slices(batches, "text"):
            writer = writer or ShardWriter(folder, name)
            ids, starts = encoder.encode(words.texts(batch.column("text")))
            ids = np.insert(ids, starts[1:], end_id)
            writer.append(ids)
            starts = starts + np.arange(len(starts))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([name] * n), pa.array([number] * n, pa.int64()),
                 pa.array(offset + starts[:-1]), pa.array(np.diff(starts))],
                ["doc_id", "shard", "shard_no", "offset", "n_tokens"],
            )
            offset += len(ids)
        if writer:
            writer.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder of shards, with each document's ``start`` over all shards."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per shard, so this window stays small however many documents there are.
    before = Window.orderBy("shard_no").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard_no").agg(F.sum("n_tokens").alias("_ids")).select(
        "shard_no", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before")
    )
    return index.join(shards, "shard_no").withColumn("start", F.col("_before") + F.col("offset")).drop("_before")


def _documents(index: pa.RecordBatch, folder: str) -> Iterator[np.ndarray]:
    """Ids of each document that the index rows name."""
    name, reader = None, None
    for shard, offset, count in zip(*(index.column(c).to_pylist() for c in ("shard", "offset", "n_tokens")), strict=True):
        if shard != name:
            if reader:
                reader.close()
            name, reader = shard, ShardReader(folder, shard)
        yield reader.read(offset, count)
    if reader:
        reader.close()


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of the documents in ``index``, any selection of its rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids in enumerate(_documents(batch, folder)):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, 1), "start": batch.column("start").slice(row, 1),
                    "ids": pa.array([ids.astype(np.int64)], pa.list_(pa.int64())),
                })

    return index.mapInArrow(read, "doc_id long, start long, ids array<long>")


def token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Read the documents in ``index`` back: ``doc_id, start, n_tokens, ids_crc32``.

    The checksum is taken over the ids as stored, so two corpora can be compared without
    moving their ids.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in _documents(batch, folder)]
            counts, sums = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return index.select("doc_id", "start", "shard", "offset", "n_tokens").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_and_read_back(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the session's shared folder and digest what they hold."""
    folder = run_folder(docs.sparkSession, "tokens")
    index = write_tokens(docs, folder, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return token_digests(index, folder)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of every stored document, with a digest of each document read back."""
    return encode_and_read_back(spark.read.parquet(f"{root}/documents.parquet"))
