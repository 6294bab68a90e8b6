"""Token ids of a corpus in compressed shards that can be read document by document.

A shard is a run of independent zstandard frames, one per document, followed by two
skippable frames: the ids of the documents, and a seek table in the public zstandard
seekable format (compressed size, decompressed size and checksum of every frame). Any
zstandard tool can decompress a shard whole; ``TokenShard`` reads the end of the file and
then only the frames asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.tokens import encoder
from caudal.session import job_folder, materialize

SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("size", "<u4"), ("full", "<u4"), ("check", "<u4")])
NO_ID = np.iinfo(np.int64).min
LEVEL = 3


def _open(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_shard(uri: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs as one shard; returns documents and tokens written."""
    import zstandard

    files, path = _open(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    press, doc_ids, entries = zstandard.ZstdCompressor(level=LEVEL), [], []
    with files.open_output_stream(path, compression=None) as out:
        for doc_id, ids in documents:
            frame = press.compress(ids)
            out.write(frame)
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            entries.append((len(frame), len(ids), _checksum(ids)))
        index = np.array(doc_ids, "<i8").tobytes()
        table = np.array(entries, ENTRY).tobytes()
        out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table)
        out.write(struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE_MAGIC))
    return len(entries), sum(e[1] for e in entries) // 4


class TokenShard:
    """Random access to the documents of one shard."""

    def __init__(self, uri: str):
        files, path = _open(uri)
        self._file = files.open_input_file(path)
        end = self._file.size()
        n, _, magic = struct.unpack("<IBI", self._file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = end - 9 - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._file.read_at(n * ENTRY.itemsize, table), ENTRY)
        self.doc_ids = np.frombuffer(self._file.read_at(8 * n, table - 8 - 8 * n), "<i8")
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["size"], dtype=np.int64)])

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._file.close()

    def read(self, place: int) -> bytes:
        """The ids of the document at ``place``, checked against their checksum."""
        import zstandard

        frame = self._file.read_at(int(self.entries["size"][place]), int(self.offsets[place]))
        full = int(self.entries["full"][place])
        ids = zstandard.ZstdDecompressor().decompress(frame, max_output_size=full) if full else b""
        if len(ids) != full or _checksum(ids) != self.entries["check"][place]:
            raise ValueError(f"frame {place} is damaged")
        return ids

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document with this id."""
        return [self.read(int(i)) for i in np.flatnonzero(self.doc_ids == doc_id)]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids as shards in ascending order of ``doc_id``.

    Returns the list of shards: ``shard, path, n_docs, n_tokens``. A null text counts as
    empty, so its document holds only ``end_id``; null ids come first; rows that repeat an
    id stay apart. Every attempt of a task writes a file of its own, and only files of
    attempts that ended well are listed, so lost executors leave no damage.
    """
    spark = docs.sparkSession
    folder = folder or job_folder(spark, "token-files")
    end = struct.pack("<I", end_id)

    def encoded(frames: Iterator[pd.DataFrame]):
        encode = encoder(tokenizer).encode
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids, = encode([None if text is None else str(text)])
                yield None if pd.isna(doc_id) else int(doc_id), ids + end

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.tokens.zst"
        n_docs, n_tokens = write_shard(path, encoded(frames))
        yield pd.DataFrame({"shard": [shard], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInPandas(write, "shard int, path string, n_docs long, n_tokens long")
    return materialize(written, "token-shards").where("n_docs > 0")


def read_token_files(shards: DataFrame) -> DataFrame:
    """What the shards hold: ``doc_id, start, n_tokens, ids_crc32, path``.

    ``start`` counts the ids of all documents before. Every frame is read and checked.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # a row per shard

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, base in zip(frame["path"], frame["base"]):
                with TokenShard(path) as shard:
                    counts = shard.entries["full"].astype(np.int64) // 4
                    yield pd.DataFrame({
                        "doc_id": pd.array(shard.doc_ids, "Int64").copy() if (shard.doc_ids != NO_ID).all() else
                        pd.Series([None if i == NO_ID else i for i in shard.doc_ids.tolist()], dtype="Int64"),
                        "start": base + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "ids_crc32": [zlib.crc32(shard.read(i)) for i in range(len(counts))],
                        "path": path})

    spread = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(spread, "shard").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, path string")
