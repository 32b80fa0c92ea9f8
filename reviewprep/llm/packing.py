"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. Pieces are dealt into random groups, and
each group is packed on its own by first-fit decreasing: pieces in falling order of length, each
into the first sequence that still has room. A tournament tree over the sequences' free room finds
that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewprep.llm._tables import fresh_name, slices
from reviewprep.llm.tokens import default_tokenizer, encoder

#: Documents in a group, on average: enough that only a group's last sequences stay unfilled.
GROUP_DOCUMENTS = 8192
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; bins are numbered from 0.

    ``room`` is a tournament tree: a leaf holds a bin's free room, a node the larger of its two.
    Items of equal length keep their order. Items are 1 to ``capacity`` long.
    """
    size = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * size)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < size:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - size, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of every document, ``end_id`` last, cut into pieces of at most ``capacity`` ids.

    Returns doc_id, start (the document's ids before the piece), length, doc_tokens (the document's
    ids in all) and ids (little-endian unsigned 32-bit integers). A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    for a in range(0, len(ids), 4 * capacity):
                        piece = ids[a : a + 4 * capacity]
                        rows.append((doc, a // 4, len(piece) // 4, len(ids) // 4, piece))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.binary()])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_pieces(pieces: DataFrame, documents: int, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has doc_id, start and length (1 to ``capacity``); further columns pass through.
    ``documents`` is their number of documents, which sets the number of groups. Pieces are dealt by
    a hash of doc_id and start, so a long document, or many rows of one id, spreads over all groups.
    """
    groups = max(1, round(documents / GROUP_DOCUMENTS))
    group = fresh_name(pieces, "group")
    numbers = [StructField("sequence_id", LongType()), StructField("offset", LongType())]

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        first = table[group][0].as_py() << 32
        return table.drop_columns([group]).append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn(group, F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy(group).applyInArrow(pack, StructType([*pieces.schema.fields, *numbers]))


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, each ended by id 0, into sequences of at most 1024 ids.

    One row for each piece: doc_id, start, length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), doc_tokens, sequence_id and offset.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = token_pieces(docs, tokenizer or default_tokenizer(), end_id=0, capacity=1024)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(digests, docs.count(), capacity=1024)
