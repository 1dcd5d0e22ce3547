"""Exact search for the largest inner products of integer vectors.

Vectors are sorted by length, longest first, and cut into blocks. The longest block is searched
first and gives each query a score to beat. As |q| |c| bounds a product, a query is then sent only to
blocks that are long enough to beat it. Inside a block the vectors are turned so that most of their
length lies in the first coordinates (the singular vectors of all rows). The product over these
coordinates plus the product of the lengths of the rest bounds the score, so most candidates are
left after a few coordinates. Products of those that remain are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadata.llm.exchange import group_starts, stored

BLOCK_BYTES = 64 << 20
ROTATED = 256  # coordinates that are turned; those after them only count in the length of the rest
STEPS = (0.25, 0.5)  # shares of the turned coordinates after which candidates are dropped
QUERIES_AT_ONCE, STRIP = 256, 4096
SLACK = 1e-9  # relative error that sums of doubles stay below
EXACT = float(1 << 53)  # whole numbers up to here are exact in doubles
FOUND = "query_id long, vec_id long, score long"


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows, short ones filled up with zeros to the longest or to ``width``."""
    col = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = np.diff(col.offsets.to_numpy())
    out = np.zeros((len(size), max([width, *size])), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = col.flatten().to_numpy()
    return out


def rotation(vectors: DataFrame) -> np.ndarray:
    """Singular vectors of all rows, largest first, over at most ``ROTATED`` coordinates."""
    width = min(ROTATED, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)

    def squares(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch["vector"], width)[:, :width].astype(np.float64)
            total += x.T @ x
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": at, "value": total.ravel()[at]})

    sums = vectors.select("vector").mapInArrow(squares, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    gram = np.zeros(width * width)
    for cell, value in sums.collect():  # at most ROTATED squared numbers
        gram[cell] = value
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


class Side:
    """Vectors of one side with their turned coordinates and the length left after each step."""

    def __init__(self, table: pa.Table, width: int, turn: np.ndarray):
        self.ids, self.whole = table["id"].to_numpy(), matrix(table["vector"], width)
        self.length = np.sqrt(table["square"].to_numpy())
        self.turned = self.whole[:, :len(turn)].astype(np.float64) @ turn
        self.cuts = [0, *(int(len(turn) * s) for s in STEPS), len(turn)]
        square = np.cumsum(self.turned**2, 1)
        self.rest = [np.sqrt(np.maximum(self.length**2 * (1 + SLACK) - square[:, c - 1], 0)) if c else self.length
                     for c in self.cuts]


def products(queries: np.ndarray, others: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Exact inner products, held within 64 bits; ``reach`` bounds the products of each query."""
    out = np.zeros((len(queries), len(others)), np.int64)
    small = reach < EXACT
    out[small] = queries[small].astype(np.float64) @ others.T.astype(np.float64)
    limits = np.iinfo(np.int64)
    for i in np.flatnonzero(~small):
        exact = others.astype(object) @ queries[i].astype(object)
        out[i] = [min(max(int(x), limits.min), limits.max) for x in exact]
    return out


def best(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each row, in order; ties go to the smaller id."""
    order = np.lexsort((ids, -score.astype(np.float64), row))
    if len(score) and np.abs(score.astype(np.float64)).max() >= EXACT:
        order = np.array(sorted(range(len(row)), key=lambda i: (row[i], -int(score[i]), ids[i])), np.int64)
    new = np.flatnonzero(group_starts(row[order]))
    place = np.arange(len(order)) - np.repeat(new, np.diff([*new, len(order)]))
    return order[place < k]


def search(queries: Side, others: Side, beat: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of each query's ``k`` best of ``others``, where they reach ``beat``."""
    row, ids, score = (np.zeros(0, np.int64) for _ in range(3))
    beat, beat_id = beat.copy(), np.full(len(beat), np.iinfo(np.int64).max)
    low, strip = 0, 4 * k
    while low < len(others.ids):
        at = np.arange(low, min(low + strip, len(others.ids)))
        low, strip = low + strip, min(2 * strip, STRIP)  # the first strips set a score to beat cheaply
        need = beat - SLACK * (queries.length * others.length[at].max() + 1)
        part = np.zeros((len(beat), len(at)))
        for step, (a, b) in enumerate(zip(queries.cuts[:-1], queries.cuts[1:], strict=True), 1):
            part += queries.turned[:, a:b] @ others.turned[at, a:b].T
            alive = (part + np.outer(queries.rest[step], others.rest[step][at]) >= need[:, None]).any(0)
            at, part = at[alive], part[:, alive]
        if not len(at):
            continue
        value = products(queries.whole, others.whole[at], queries.length * others.length[at].max())
        name = others.ids[at]
        good = (value > beat[:, None]) | ((value == beat[:, None]) & (name < beat_id[:, None]))
        i, j = np.nonzero(good & (name != queries.ids[:, None]))
        row, ids, score = np.append(row, i), np.append(ids, name[j]), np.append(score, value[i, j])
        keep = best(row, score, ids, k)
        row, ids, score = row[keep], ids[keep], score[keep]
        last = np.flatnonzero(np.bincount(row, minlength=len(beat)) == k)
        end = np.searchsorted(row, last, "right") - 1
        beat[last], beat_id[last] = score[end], ids[end]
    return row, ids, score


def largest_products(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id",
                     vector_col: str = "vector", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` largest inner products of each query with the other rows.

    ``vectors`` has whole numbers in ``vector_col``; ``is_query`` is an SQL condition on its columns.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query with fewer than ``k`` others gets all. Rows without an id, without a vector or with a
    missing component take no part. Shorter vectors count as filled up with zeros. Of rows with the same id,
    the greatest vector counts. Products beyond 64 bits count as the nearest number within them.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
                          F.expr(is_query).alias("asks"))
    rows = rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = stored(rows.withColumn("square", F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))), "vectors")
    size, query_size, width = rows.agg(
        F.sum(F.size("vector") * F.lit(8)), F.sum(F.when(F.col("asks"), F.size("vector") * F.lit(8))),
        F.max(F.size("vector"))).first()
    turn = rotation(rows)
    count = max(spark.sparkContext.defaultParallelism, -(-(size or 0) // block_bytes))
    parts = max(1, -(-(query_size or 0) // block_bytes))
    # Equal lengths are dealt by id, so a vector that fills a third of the table fills no block alone.
    blocks = stored(rows.repartitionByRange(count, F.desc("square"), "id").withColumn("block", F.spark_partition_id()), "blocks")
    longest = stored(blocks.groupBy("block").agg(F.max("square").alias("longest")), "lengths")
    queries = blocks.where("asks").select("id", "vector", "square", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))

    def compare(others: pa.Table, asking: pa.Table) -> pa.Table:
        others = others.sort_by([("square", "descending"), ("id", "ascending")])
        right, found = Side(others, width, turn), []
        for low in range(0, asking.num_rows, QUERIES_AT_ONCE):
            some = asking.slice(low, QUERIES_AT_ONCE)
            left = Side(some, width, turn)
            row, ids, score = search(left, right, some["beat"].to_numpy(), k)
            found.append(pa.table({"query_id": left.ids[row], "vec_id": ids, "score": score}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})

    def searched(sent: DataFrame) -> DataFrame:
        """Every query of ``sent`` compared with the block beside it."""
        sent = stored(sent, "asked")
        met = F.broadcast(sent.groupBy("block", F.col("part").alias("met")).count())  # one row per pair of blocks of fixed size
        others = blocks.join(met, "block").select("block", "met", "id", "vector", "square")
        return others.groupBy("block", "met").cogroup(sent.groupBy("block", "part")).applyInArrow(compare, FOUND)

    least = F.lit(np.iinfo(np.int64).min)
    first = longest.agg(F.min("block").alias("block"))
    found = stored(searched(queries.crossJoin(first).withColumn("beat", least)), "first-products")
    beat = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("beat"))
    waiting = queries.join(beat, F.col("id") == F.col("query_id"), "left").withColumn("beat", F.coalesce("beat", least)).drop("query_id")
    later = longest.join(first.select(F.col("block").alias("done")), F.col("block") > F.col("done")).drop("done")
    reaches = F.sqrt("square") * F.sqrt("longest") * (1 + SLACK) >= F.col("beat")
    found = found.union(searched(waiting.join(F.broadcast(later), reaches).drop("longest")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
