"""Exact top-k search by distributed histogram selection.

Every query is scored against every row in blocks.  A pass counts the scores
of each query in equal bins of the range that holds its k-th best value, and
the next pass looks only into the bin where that value lies.  When the bins
are one wide, the k-th value is known; the rows that reach it are kept and
ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows and queries per block, which bound a task's memory, and bins per pass.
ROWS, QUERIES, BINS = 8192, 2048, 1024
# Queries whose scores against a block are held at a time.
SCORED = 128


def quantised(vectors: DataFrame, vec_id: str, vector: str, scale: int = 256) -> DataFrame:
    """``(id, vector)`` with integer components floor(scale * x).

    Left out are rows whose id or vector is null and vectors with a null or
    non-finite component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(vec_id).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths, out = lists.value_lengths().to_numpy(), np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _scores(queries: pa.Table, rows: pa.Table):
    """Scores of a few queries at a time against all rows of a block; a query's own id scores -inf.

    Doubles hold the integers exactly below 2**53.
    """
    width = max((pa.compute.max(t["vector"].combine_chunks().value_lengths()).as_py() or 0) for t in (queries, rows))
    left, right = _matrix(queries["vector"], width), _matrix(rows["vector"], width).T
    query_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    for start in range(0, len(left), SCORED):
        part = slice(start, start + SCORED)
        scores = left[part] @ right
        scores[query_ids[part, None] == ids] = -np.inf
        yield part, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries`` by integer inner product.

    Both have (id, vector) as :func:`quantised` gives them.  Returns
    (query_id, rank, vec_id, score); a query with fewer other rows gets them
    all.  A row with the query's own id is never its result.  If a query id is
    repeated, its smallest vector is searched.
    """
    # The alias makes the id a column of its own, also if the queries come from ``vectors``.
    queries = queries.groupBy(F.col("id").alias("id")).agg(F.min("vector").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    total, largest = vectors.agg(F.count("*"), F.coalesce(F.max(norm), F.lit(0.0))).first()
    row_blocks, query_blocks = max(1, math.ceil(total / ROWS)), max(1, math.ceil(queries.count() / QUERIES))
    bound = int(largest) + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))

    def against_all(bounded: DataFrame, work, schema: str) -> DataFrame:
        """Run ``work`` on each block of queries with each block of rows."""
        asked = bounded.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
        keys = ["row_block", "query_block"]
        return asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(work, schema)

    width = BINS ** max(1, math.ceil(math.log(2 * bound + 1, BINS)))
    bounds = queries.withColumns({"low": F.lit(-bound).cast("long"), "above": F.lit(0).cast("long")})
    while width > 1:
        width //= BINS
        counted = against_all(bounds, _histogram(k, width), "id long, low long, above long, bin long, n long")
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        # The first bin from above with which k scores are reached; the last one if there are fewer.
        found = (counted.groupBy("id", "low", "above", "bin").agg(F.sum("n").alias("n"))
                 .withColumn("so_far", F.col("above") + F.sum("n").over(down))
                 .where(F.col("so_far") - F.col("n") < k)
                 .groupBy("id").agg(F.min_by(F.struct((F.col("low") + F.col("bin") * width).alias("low"),
                                                      (F.col("so_far") - F.col("n")).alias("above")), "bin").alias("at"))
                 .select("id", "at.low", "at.above"))
        bounds = queries.join(found, "id")
    best = against_all(bounds, _reaching(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _histogram(k: int, width: int):
    """Counts of a block's scores in ``BINS`` bins of ``width`` from each query's ``low``.

    Bins below the one with which the block alone reaches k are left out: the
    k-th best of all rows cannot lie there.
    """
    def work(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and rows.num_rows:
            low, above, ids = (queries[c].to_numpy() for c in ("low", "above", "id"))
            for part, scores in _scores(queries, rows):
                bins = np.floor((scores - low[part, None]) / width)
                which, _ = inside = np.nonzero((bins >= 0) & (bins < BINS))
                counts = np.bincount(which * BINS + bins[inside].astype(np.int64), minlength=len(scores) * BINS)
                counts = counts.reshape(-1, BINS)
                higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                query, found = np.nonzero((counts > 0) & (higher + above[part, None] < k))
                out.append((ids[part][query], low[part][query], above[part][query], found, counts[query, found]))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64)] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "low", "above", "bin", "n"])

    return work


def _reaching(k: int):
    """A block's rows that score at least each query's k-th value, ``low``; of more than k the best."""
    def work(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and rows.num_rows:
            low, query_ids, ids = queries["low"].to_numpy(), queries["id"].to_numpy(), rows["id"].to_numpy()
            for part, scores in _scores(queries, rows):
                query, row = np.nonzero(scores >= low[part, None])
                order = np.lexsort((ids[row], -scores[query, row], query))
                query, row = query[order], row[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                query, row = query[place < k], row[place < k]
                out.append((query_ids[part][query], ids[row], scores[query, row].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return work
