"""Token-id files with shuffled bit or byte planes.

File layout, integers little-endian:

- the 8 bytes ``IDPLANE1``;
- for each block of up to 65,536 ids its planes, each compressed with zstandard: plane k
  holds byte k (or bit k) of every id of the block, so constant high bytes vanish;
- the index, compressed: int64 counts of documents, blocks and planes, document keys, ids
  of each document, ids of each block, and the compressed size of each plane of each block;
- the index's size as int64 and again ``IDPLANE1``.

Each task writes one file for its range of document keys, under a name of its own. A file
counts only once its row is in the manifest, so a task that is repeated after a lost
executor leaves at most an unused file behind.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.word_ids import WordIds
from tidewater.plans.session import fresh_dir
from tidewater.sinks.storage import open_storage

MAGIC = b"IDPLANE1"
BLOCK_IDS = 65_536
PLANES = {"byte": 4, "bit": 32}
ROWS_AT_ONCE = 1_000


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """The byte or bit planes of ``ids``, lowest first."""
    by_id = ids.astype("<u4").view("u1").reshape(len(ids), 4)
    if unit == "byte":
        return [plane.tobytes() for plane in by_id.T]
    return [np.packbits(plane).tobytes() for plane in np.unpackbits(by_id, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    if len(planes) == PLANES["byte"]:
        by_id = np.stack([np.frombuffer(plane, "u1") for plane in planes], axis=1)
    else:
        bits = np.stack([np.unpackbits(np.frombuffer(plane, "u1"), count=n) for plane in planes], axis=1)
        by_id = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(by_id).view("<u4").reshape(n)


class PlaneWriter:
    """Writes one file to ``sink``, a block at a time."""

    def __init__(self, sink, unit: str = "byte", level: int = 3):
        self.sink, self.unit = sink, unit
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.keys: list[int] = []
        self.lengths: list[int] = []
        self.blocks: list[int] = []
        self.sizes: list[int] = []
        self.waiting = bytearray()
        sink.write(MAGIC)

    def add(self, key: int, ids: bytes) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.waiting += ids
        full = len(self.waiting) // (4 * BLOCK_IDS) * 4 * BLOCK_IDS
        for start in range(0, full, 4 * BLOCK_IDS):
            self._block(bytes(self.waiting[start : start + 4 * BLOCK_IDS]))
        del self.waiting[:full]

    def _block(self, ids: bytes) -> None:
        planes = [self.compress(plane) for plane in to_planes(np.frombuffer(ids, "<u4"), self.unit)]
        self.blocks.append(len(ids) // 4)
        self.sizes += map(len, planes)
        self.sink.write(b"".join(planes))

    def finish(self) -> None:
        if self.waiting:
            self._block(bytes(self.waiting))
        counts = [len(self.keys), len(self.blocks), PLANES[self.unit]]
        index = np.array([*counts, *self.keys, *self.lengths, *self.blocks, *self.sizes], "<i8")
        packed = self.compress(index.tobytes())
        self.sink.write(packed + len(packed).to_bytes(8, "little") + MAGIC)


class PlaneReader:
    """Reads one file from ``source``, which can seek; any block can be read by itself."""

    def __init__(self, source):
        self.source = source
        self.decompress = zstandard.ZstdDecompressor().decompress
        source.seek(0, 2)
        end = source.tell()
        source.seek(end - 16)
        tail = source.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a whole token-id file")
        size = int.from_bytes(tail[:8], "little")
        source.seek(end - 16 - size)
        index = np.frombuffer(self.decompress(source.read(size)), "<i8")
        n, blocks, planes = (int(x) for x in index[:3])
        self.keys, self.lengths, self.blocks, sizes = np.split(index[3:], np.cumsum([n, n, blocks]))
        self.sizes = sizes.reshape(blocks, planes)
        self.offsets = len(MAGIC) + np.concatenate([[0], np.cumsum(self.sizes.sum(axis=1))])

    def block(self, i: int) -> np.ndarray:
        self.source.seek(int(self.offsets[i]))
        planes = [self.decompress(self.source.read(int(size))) for size in self.sizes[i]]
        return from_planes(planes, int(self.blocks[i]))

    def documents(self) -> Iterator[tuple[int, int, int]]:
        """Key, number of ids and CRC-32 of the ids of each document, from the blocks."""
        rest, block = b"", 0
        for key, length in zip(self.keys.tolist(), self.lengths.tolist(), strict=True):
            left, crc = 4 * length, 0
            while left:
                if not rest:
                    rest, block = self.block(block).tobytes(), block + 1
                crc, left, rest = zlib.crc32(rest[:left], crc), left - len(rest[:left]), rest[left:]
            yield key, length, crc


def write_token_files(
    docs: DataFrame,
    vocabulary: bytes,
    end_id: int,
    folder: str,
    unit: str = "byte",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the ids of all texts in ascending key order; return the manifest, written too.

    Each document's ids end with ``end_id``; a null or empty text has only that. Files follow
    each other by key range. The manifest has a row for each file: ``path``, ``first_key``,
    ``documents``, ``ids`` and ``start``, the ids in all files before it. Keys are integers
    and not null; repeated keys are written each, next to each other.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(WordIds(vocabulary))
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(folder)
        path, writer, total = f"{base}/ids-{uuid.uuid4().hex}.planes", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    if writer is None:
                        storage.create_dir(base, recursive=True)
                        writer = PlaneWriter(storage.open_output_stream(path), unit)
                    ids = encoder.value.encode(text or "") + end
                    writer.add(key, ids)
                    total += len(ids) // 4
        if writer is not None:
            writer.finish()
            writer.sink.close()
            yield pa.RecordBatch.from_pydict(
                {"name": [path.rpartition("/")[2]], "first_key": [writer.keys[0]], "documents": [len(writer.keys)], "ids": [total]}
            )

    ordered = docs.select(F.col(id_col).cast("bigint"), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    written = ordered.mapInArrow(write, "name STRING, first_key BIGINT, documents BIGINT, ids BIGINT")
    written.write.parquet(f"{folder}/files")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(written.schema).parquet(f"{folder}/files").select(
        F.concat(F.lit(f"{folder}/"), "name").alias("path"), "first_key", "documents", "ids",
        F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"),
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document in the files: key, ``start`` among all ids, ``n_tokens``, ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                storage, path = open_storage(file["path"])
                with storage.open_input_file(path) as source:
                    keys, lengths, crcs = zip(*PlaneReader(source).documents(), strict=True)
                starts = file["start"] + np.cumsum([0, *lengths[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"],
                )

    files = manifest.select("path", "start").repartition(max(1, manifest.count()))
    return files.mapInArrow(read, f"`{id_col}` BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def token_file_folder(spark) -> str:
    """A new folder for one set of files on the storage that the cluster shares."""
    return fresh_dir(spark, "token-files")
