"""Token-id files: one zstandard frame per document and a seek table at the end.

Layout of a file: a frame per document (its ids as little-endian unsigned 32-bit integers, with
the frame's own content checksum), a skippable frame with the document ids, and the seek table of
the public zstandard seekable format: each frame's compressed size, content size and the low half
of its content's XXH64. A reader loads the two tables and decompresses only the frames it wants.

Tasks write through the file system of the folder's URI, under names no other attempt uses. Only
the files of finished tasks stand in the manifest, so what a lost executor left is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.tokens import encoder, tokenizer_file
from runledger.workspace import materialize, new_folder

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FILE_BYTES, FILE_DOCUMENTS = 256 << 20, 1 << 20
ENTRY = np.dtype([("packed", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
MANIFEST = "part int, number int, file string, documents long, tokens long, least_id long, greatest_id long"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, path: str):
        import zstandard

        store, place = _located(path)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(place, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.path, self.size, self.ids, self.entries = path, 0, [], []

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        import xxhash

        content = tokens.astype("<u4").tobytes()
        frame = self.packer.compress(content)
        self.out.write(frame)
        self.size += len(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> dict:
        known = np.array([i is not None for i in self.ids], np.uint8)
        ids = np.array([i or 0 for i in self.ids], "<i8").tobytes() + known.tobytes()
        table = np.array([*self.entries, (len(ids) + 8, 0, 0)], ENTRY)
        self.out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        self.out.write(struct.pack("<II", TABLE_MAGIC, table.nbytes + 9) + table.tobytes())
        self.out.write(struct.pack("<IBI", len(table), 1 << 7, SEEKABLE_MAGIC))
        self.out.close()
        present = [i for i in self.ids if i is not None]
        return {
            "file": self.path, "documents": len(self.ids), "tokens": int(table["content"].sum(dtype=np.int64)) // 4,
            "least_id": min(present, default=None), "greatest_id": max(present, default=None),
        }


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield ``(doc_id, start, ids)`` of a file's documents, or only of those in ``wanted``.

    ``start`` counts the ids before the document in this file. A frame that does not match its
    checksum raises an error.
    """
    import xxhash
    import zstandard

    store, place = _located(path)
    with store.open_input_file(place) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(file.read_at(count * ENTRY.itemsize, size - 9 - count * ENTRY.itemsize), ENTRY)
        places = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
        starts = (np.cumsum(table["content"], dtype=np.int64) - table["content"]) // 4
        ids = file.read_at(9 * (count - 1), int(places[-1]) + 8)
        known = np.frombuffer(ids, np.uint8, count - 1, 8 * (count - 1))
        unpacker = zstandard.ZstdDecompressor()
        for i, doc_id in enumerate(np.frombuffer(ids, "<i8", count - 1).tolist()):
            doc_id = doc_id if known[i] else None
            if wanted is None or doc_id in wanted:
                content = unpacker.decompress(file.read_at(int(table["packed"][i]), int(places[i])))
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != table["checksum"][i]:
                    raise ValueError(f"{path}: frame {i} does not match its checksum")
                yield doc_id, int(starts[i]), content


def _write(folder: str, tokenizer: Broadcast):
    def run(batches):
        part, number, done, writer = TaskContext.get().partitionId(), 0, [], None
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, tokens in encoder(tokenizer).encode(batch.column("text")):
                if writer and (writer.size >= FILE_BYTES or len(writer.ids) >= FILE_DOCUMENTS):
                    done.append(writer.close() | {"part": part, "number": number})
                    writer, number = None, number + 1
                writer = writer or TokenFileWriter(f"{folder}/tokens-{part:06d}-{number:06d}-{uuid.uuid4().hex}.zst")
                writer.add(ids[row], tokens)
        if writer:
            done.append(writer.close() | {"part": part, "number": number})
        schema = [("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()),
                  ("tokens", pa.int64()), ("least_id", pa.int64()), ("greatest_id", pa.int64())]
        yield pa.RecordBatch.from_pylist(done, pa.schema(schema))
    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids into ``folder``, in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` and ``text``; null and empty texts have the end id alone, a null
    ``doc_id`` comes first, and repeated ids follow each other. ``folder`` must be a folder that all
    workers reach. Returns the manifest, a row per file: ``part`` and ``number`` (their order),
    ``file``, ``documents``, ``tokens``, ``least_id`` and ``greatest_id``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.mapInArrow(_write(folder, tokenizer_file(spark, tokenizer)), MANIFEST), spark, "manifest")


def _read(wanted: set[int] | None):
    def run(batches):
        for batch in batches:
            for file, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                rows, size = [], 0
                for doc_id, start, ids in read_file(file, wanted):
                    rows.append({"doc_id": doc_id, "start": before + start, "ids": ids})
                    size += len(ids)
                    if size >= 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)
    return run


SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def read_token_files(manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Return ``doc_id, start, ids`` of all documents, or of those in the short list ``doc_ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are bytes, four per id.
    """
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    if doc_ids is not None:
        near = [F.col("least_id").isNull() | F.lit(i).between(F.col("least_id"), F.col("greatest_id")) for i in doc_ids]
        files = files.where(F.greatest(F.lit(False), F.lit(False), *near))
    files = files.select("file", "before").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(_read(None if doc_ids is None else set(doc_ids)), "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    read = read_token_files(write_token_files(documents, new_folder(spark, "token-files")))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
