"""Exact nearest vectors by inner product, reading sorted lists of components.

For each block of vectors, every component has a sorted list.  The lists are
read from the end that suits the query, to growing depth.  What was read and
what stands at the frontier bound each vector's score from below and above;
reading stops when no vector outside a small set can reach the best ones, and
only that set is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.shared import arrow_schema, as_batch, read_table

BEST = 10
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
TASK_QUERY_BLOCKS = 32  # queries that one task compares with its vectors
SCALE = 1024


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, parts``: components times 1024, rounded down; vectors with null or non-finite ones are left out."""
    known = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(known & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("parts")))


def blocks_of(vectors: DataFrame, many: int, side: str) -> DataFrame:
    """One row for each of ``many`` blocks, with its ids and vectors."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int")
    return (vectors.groupBy(block.alias(f"{side}_block"))
            .agg(F.collect_list(F.struct("vec_id", "parts")).alias(side))
            .select(f"{side}_block", F.col(f"{side}.vec_id").alias(f"{side}_ids"), F.col(f"{side}.parts").alias(f"{side}_parts")))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros; floats if sums of products stay exact in them."""
    held = np.zeros((len(vectors), width), np.int64)
    held[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return held.astype(np.float64) if np.abs(held).max(initial=0) < 2**20 and width <= 4096 else held


def sorted_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each component's values from the largest down, and every vector's place in these lists."""
    order = np.argsort(-vectors, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(len(vectors))[:, None], axis=0)
    return np.take_along_axis(vectors, order, axis=0), place


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, place: np.ndarray, best: int):
    """For each query, the positions and scores of the block's best vectors other than its own."""
    many = len(vectors)
    least, most = lists[-1], lists[0]
    waiting, depth = np.arange(len(queries)), max(1, many // 8)
    while len(waiting):
        depth = min(depth, many)
        up, down = np.maximum(queries[waiting], 0).T, np.minimum(queries[waiting], 0).T
        # Positive weights read a list from its largest value, negative ones from its smallest.
        from_top, from_bottom = place < depth, place >= many - depth
        upper = np.where(from_top, vectors, lists[depth - 1]) @ up + np.where(from_bottom, vectors, lists[many - depth]) @ down
        lower = upper if depth == many else np.where(from_top, vectors, least) @ up + np.where(from_bottom, vectors, most) @ down
        own = ids[:, None] == query_ids[waiting]
        lower = np.where(own, np.iinfo(np.int64).min if lower.dtype == np.int64 else -np.inf, lower)
        reach = np.partition(lower, max(0, many - best), axis=0)[max(0, many - best)]
        open_set = (upper >= reach) & ~own
        done = (open_set.sum(axis=0) <= 8 * best) | (depth == many)
        for at in np.flatnonzero(done):
            left = np.flatnonzero(open_set[:, at])
            scores = vectors[left] @ queries[waiting[at]]
            first = np.lexsort((ids[left], -scores))[:best]
            yield waiting[at], left[first], scores[first]
        waiting, depth = waiting[~done], depth * 2


def best_of_blocks(batches: Iterator[pa.RecordBatch], width: int, best: int) -> Iterator[tuple[int, int, int]]:
    """``query_id, vec_id, score``: the best vectors of each query in all pairs of blocks that a task gets."""
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    current = None
    for batch in batches:
        for row in range(batch.num_rows):
            block, query_ids, query_parts, vector_ids, vector_parts = (column[row] for column in batch.columns)
            if current != block.as_py():
                current, ids, vectors = block.as_py(), vector_ids.values.to_numpy(), as_matrix(vector_parts.values, width)
                lists, place = sorted_lists(vectors)
            query_ids, queries = query_ids.values.to_numpy(), as_matrix(query_parts.values, width)
            mixed = queries.dtype != vectors.dtype
            asked, held, tops = (m.astype(np.int64) if mixed else m for m in (queries, vectors, lists))
            for query, at, scores in best_in_block(asked, query_ids, held, ids, tops, place, best):
                query_id, at, scores = int(query_ids[query]), ids[at], scores.astype(np.int64)
                if query_id in found:
                    at, scores = np.append(found[query_id][0], at), np.append(found[query_id][1], scores)
                    first = np.lexsort((at, -scores))[:best]
                    at, scores = at[first], scores[first]
                found[query_id] = at, scores
    for query_id, (at, scores) in found.items():
        yield from ((query_id, *pair) for pair in zip(at.tolist(), scores.tolist(), strict=True))


def nearest(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``best`` vectors by inner product, ties to the smaller id.

    Both tables have ``vec_id, embedding``.  Every block of queries meets every
    block of vectors once.  Blocks are paired where they are read: neither side
    is copied for each block of the other, nor sent through the driver.  A
    query's own id is no result; vectors that are null or hold null or
    non-finite components take no part; missing trailing components count as
    zero; other columns are ignored.
    """
    held, asked = whole_vectors(vectors).dropDuplicates(["vec_id"]), whole_vectors(queries).dropDuplicates(["vec_id"])
    many, width = held.agg(F.count("*"), F.max(F.size("parts"))).first()
    n_queries, query_width = asked.agg(F.count("*"), F.max(F.size("parts"))).first()
    n_blocks, n_query_blocks, width = -(-many // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1, max(width or 0, query_width or 0, 1)

    left = blocks_of(held, n_blocks, "vector")
    right = blocks_of(asked, n_query_blocks, "query").coalesce(-(-n_query_blocks // TASK_QUERY_BLOCKS))
    pairs = left.crossJoin(right.hint("shuffle_replicate_nl")).select("vector_block", "query_ids", "query_parts", "vector_ids", "vector_parts")
    schema = "query_id long, vec_id long, score long"
    arrow = arrow_schema(vectors.sparkSession, schema)

    def search(batches):
        rows = best_of_blocks(batches, width, best)
        while some := list(islice(rows, 10_000)):
            yield as_batch(some, arrow)

    found = pairs.mapInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, a standing sample to judge an index by."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
