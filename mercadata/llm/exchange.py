"""Questions that every part of a corpus asks about all other parts, without moving texts.

Texts are dealt into blocks of a few megabytes by a hash of their id. In a round, each block
packs what it wants compared into records with a 64-bit hash, unique within the block, so a
passage that a third of all texts share leaves a block once. Records meet by hash range, where
one small number per record is decided from all blocks' records, and only those numbers go back.
The next step reads the block's texts with the answers of all rounds so far.

Every block has a message for every range, so messages grow faster in number than the texts.
All messages of a block are therefore slices of one array, and no code runs for each of them.

Both sides of a round are ordinary Spark groupings, so lost executors only repeat their tasks;
answers are written to the shared work folder between rounds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadata.session import run_dir

BLOCK_BYTES = 4 << 20
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ANSWER = "block long, round int, bucket long, answer binary"

Records = dict[str, np.ndarray]


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove each write's shuffle files when it ends; the results are read from the shared folder."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    path = f"{run_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    with dropped_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliced(rows: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``rows`` as one binary value for each stretch of rows up to the next end."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * rows.itemsize
    data = np.ascontiguousarray(rows).view(np.uint8)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def joined(column: pa.ChunkedArray, kind: np.dtype | type) -> np.ndarray:
    """The values that ``sliced`` cut apart, in the order of the column."""
    parts = [np.zeros(0, np.uint8)]
    for chunk in column.cast(pa.large_binary()).chunks:
        if len(chunk):
            _, offsets, data = chunk.buffers()
            at = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
            if at[0] < at[-1]:
                parts.append(np.frombuffer(data, np.uint8)[at[0]:at[-1]])
    return np.concatenate(parts).view(kind)


def ids_of(table: pa.Table, column: str = "doc_id") -> np.ndarray:
    """Ids as integers; a missing id counts as the largest."""
    return table[column].fill_null(np.iinfo(np.int64).max).to_numpy()


class Corpus:
    """Texts in blocks, with any further columns, and the rounds asked about them."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES, **more: Column):
        size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        count = max(1, -(-size // block_bytes))
        self.bits = max(1, int(count - 1).bit_length())
        self.blocks = docs.select(
            F.pmod(F.xxhash64(id_col), F.lit(count)).alias("block"),
            F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
            *[c.alias(name) for name, c in more.items()])
        self.answers: DataFrame | None = None
        self.kinds: list[type] = []

    def each(self, step: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
        """``step(texts of a block, answers of each round)`` for every block."""
        if self.answers is None:
            return self.blocks.groupBy("block").applyInArrow(lambda texts: step(texts, []), schema)
        kinds = self.kinds.copy()

        def both(texts: pa.Table, answers: pa.Table) -> pa.Table:
            rounds = [answers.filter(pc.equal(answers["round"], k)).sort_by("bucket") for k in range(len(kinds))]
            return step(texts, [joined(r["answer"], kind) for r, kind in zip(rounds, kinds, strict=True)])

        return self.blocks.groupBy("block").cogroup(self.answers.groupBy("block")).applyInArrow(both, schema)

    def ask(self, records: Callable[[pa.Table, list[np.ndarray]], Records],
            decide: Callable[[Records], np.ndarray], kind: type = np.uint8, **fields: str) -> None:
        """One round: ``records`` gives a block's arrays, ascending and unique by their ``hash``
        (or by it and further arrays); ``decide`` gets the records of many blocks with equal
        hashes together and returns a number of type ``kind`` for each. ``fields`` are the numpy
        types in which the arrays besides ``hash`` travel; ``decide`` gets integers as 64 bits."""
        shift, this = np.uint64(64 - self.bits), len(self.kinds)
        layout = np.dtype([("hash", "u8"), *fields.items()])

        def send(texts: pa.Table, got: list[np.ndarray]) -> pa.Table:
            own = records(texts, got)
            rows = np.empty(len(own["hash"]), layout)
            for name in layout.names:
                rows[name] = own[name]
            bucket = own["hash"] >> shift
            first = np.flatnonzero(group_starts(bucket))  # none if the block has nothing to send
            return pa.table({"bucket": bucket[first].astype(np.int64),
                             "block": np.full(len(first), texts["block"][0].as_py(), np.int64),
                             "data": sliced(rows, np.append(first[1:], len(rows))[:len(first)])})

        def settle(messages: pa.Table) -> pa.Table:
            rows = joined(messages["data"], layout)
            whole = {k: rows[k].astype(np.int64) if rows[k].ndim == 1 and k != "hash" else np.ascontiguousarray(rows[k])
                     for k in layout.names}
            ends = np.cumsum(pc.binary_length(messages["data"]).to_numpy().astype(np.int64)) // layout.itemsize
            return pa.table({"block": messages["block"], "round": np.full(len(ends), this, np.int32),
                             "bucket": messages["bucket"], "answer": sliced(decide(whole).astype(kind), ends)})

        sent = self.each(send, "bucket long, block long, data binary")
        new = stored(sent.groupBy("bucket").applyInArrow(settle, ANSWER), "answers")
        self.answers = new if self.answers is None else self.answers.unionByName(new)
        self.kinds.append(kind)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """True where a sorted run of equal keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def seen_elsewhere(records: Records) -> np.ndarray:
    """1 for each record whose hash another block sent too."""
    order = np.argsort(records["hash"], kind="stable")
    group = np.cumsum(group_starts(records["hash"][order])) - 1
    out = np.zeros(len(order), np.uint8)
    out[order] = np.bincount(group)[group] > 1 if len(group) else 0
    return out
