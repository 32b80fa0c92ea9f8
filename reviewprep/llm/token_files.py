"""Token-id files with fixed-width ids, and the job that writes a corpus to them.

A file holds the ids of consecutive documents. Each id takes as many bits as the largest id of the
vocabulary needs. Ids are packed in blocks of ``BLOCK`` ids that start at whole bytes, so a reader
finds any id through the block offsets and unpacks whole blocks with numpy.

Layout, all integers little-endian::

    b"IDS1"                          magic
    blocks                           packed ids, lowest bit first
    int64[blocks + 1]                byte offset of each block, and of their end
    int64[documents]                 document ids
    int64[documents + 1]             where each document's ids begin in the file, and their end
    int64 bits, block size, blocks, documents
    b"IDS1"
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.llm._tables import slices
from reviewprep.llm.tokens import default_tokenizer, encoder, vocabulary_size
from reviewprep.storage import run_dir, stored

MAGIC = b"IDS1"
BLOCK = 1 << 16
_TAIL = 4 * 8 + len(MAGIC)
_FILES = "path string, first_doc long, documents long, n_ids long"
_READ = "doc_id long, start long, ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that `pack` wrote to ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class Writer:
    """Writes one file, document by document; holds at most a block of ids and the index."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.docs, self.starts, self.offsets = [], [0], [len(MAGIC)]
        self.waiting, self.n_waiting = [], 0
        out.write(MAGIC)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([np.zeros(0, "<u4"), *self.waiting])
        for i in range(0, count, BLOCK):
            block = pack(ids[i : min(i + BLOCK, count)], self.bits)
            self.out.write(block)
            self.offsets.append(self.offsets[-1] + len(block))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.n_waiting)
        for values in (self.offsets, self.docs, self.starts, [self.bits, BLOCK, len(self.offsets) - 1, len(self.docs)]):
            self.out.write(np.array(values, "<i8").tobytes())
        self.out.write(MAGIC)
        self.out.close()


class Reader:
    """Random access to the ids of a file that `Writer` wrote."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail = self._bytes(size - _TAIL, size)
        if tail[-len(MAGIC) :] != MAGIC:
            raise ValueError("not a token-id file, or not written to its end")
        self.bits, self.block, blocks, docs = np.frombuffer(tail, "<i8", 4).tolist()
        index = np.frombuffer(self._bytes(size - _TAIL - 8 * (blocks + 2 * docs + 2), size - _TAIL), "<i8")
        self.offsets, self.docs, self.starts = np.split(index, [blocks + 1, blocks + 1 + docs])

    def _bytes(self, a: int, b: int) -> bytes:
        self.source.seek(a)
        return self.source.read(b - a)

    def ids(self, a: int, b: int) -> np.ndarray:
        """Ids ``a`` to ``b`` (excluded) of the file; only the blocks that hold them are read."""
        if a >= b:
            return np.zeros(0, "<u4")
        first, last = a // self.block, (b - 1) // self.block + 1
        data = self._bytes(self.offsets[first], self.offsets[last])
        end = min(last * self.block, int(self.starts[-1]))
        # Full blocks hold a multiple of 8 ids, so consecutive blocks unpack as one.
        return unpack(data, self.bits, end - first * self.block)[a - first * self.block : b - first * self.block]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, start in the file and ids, about 16 blocks at a time."""
        i = 0
        while i < len(self.docs):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + 16 * self.block)) - 1)
            ids = self.ids(int(self.starts[i]), int(self.starts[j]))
            for k in range(i, j):
                a, b = self.starts[k] - self.starts[i], self.starts[k + 1] - self.starts[i]
                yield int(self.docs[k]), int(self.starts[k]), ids[a:b]
            i = j


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Returns the list of files: path, first_doc, documents, n_ids, and ``base``, the number of ids in
    all files before it. Each task writes a file of its own under a name used once, so a repeated
    task leaves at most an unlisted file. A null or empty text has only the end id; documents with
    the same id follow each other by text; a null ``doc_id`` is not allowed.

    ``folder`` must be reachable by all executors; by default it is new, in the shared folder.
    """
    folder = folder or run_dir(docs.sparkSession, "token-files")
    bits = max(1, int(max(vocabulary_size(tokenizer) - 1, end_id)).bit_length())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, writer = encoder(tokenizer), None, None
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None and part.num_rows:
                    store, base = fs.FileSystem.from_uri(folder)
                    store.create_dir(base, recursive=True)
                    out = f"{base}/{uuid.uuid4().hex}.ids"
                    writer = Writer(store.open_output_stream(out), bits)
                for doc, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    writer.add(doc, np.frombuffer(ids + end, "<u4"))
        if writer:
            writer.close()
            row = {"path": [f"{folder}/{out.rpartition('/')[2]}"], "first_doc": [writer.docs[0]], "documents": [len(writer.docs)], "n_ids": [writer.starts[-1]]}
            yield pa.RecordBatch.from_pydict(row)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, _FILES), "token-file-list")
    # One row for each file, so the running sum in one task stays small.
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in listed files: doc_id, start (ids of all documents before it) and ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_file(at) as source:
                    rows, size = [], 0
                    for doc, start, ids in Reader(source).documents():
                        rows.append((doc, base + start, ids.tobytes()))
                        size += len(rows[-1][2])
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "start", "ids"])
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "start", "ids"])

    tasks = max(1, files.count())
    return files.select("path", "base").repartition(tasks).mapInArrow(read, _READ)


def write_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents, each ended by id 2, to token-id files and read them back.

    One row for each document, from the files: doc_id, start, n_tokens and ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers).
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids = read_token_files(write_token_files(docs, tokenizer or default_tokenizer(), end_id=2))
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
