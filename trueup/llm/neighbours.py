"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Rows are hash-partitioned by id into shards, and queries into blocks. Each task searches one tree
for one block, so its memory is bounded and heavily duplicated vectors do not cause skew.

Vectors that are null, empty or all zero, or contain a null or non-finite component, are skipped,
as are rows with a null id. Shorter vectors are zero-padded. Duplicate rows count once. Other
columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueup.llm.texts import expand_counts
from trueup.llm.vantage_tree import VantageTree
from trueup.sources.scratch import keep

_TREE_COLUMNS = ("points", "radii", "copies", "ids")
_INDEX_SCHEMA = "shard long, points array<double>, radii array<double>, copies array<long>, ids array<long>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """Build one tree per shard of about ``shard_rows`` ``(vec_id, embedding)`` rows.

    Every valid row is indexed. The result is a regular table with one row per shard, which can
    be saved and reused across searches.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_ids_and_matrix(rows))
        columns = {name: [getattr(tree, name).ravel()] for name in _TREE_COLUMNS}
        return pa.table({"shard": rows["shard"][:1], **columns})

    shard = _hash_partition_id(math.ceil(vectors.count() / shard_rows))
    sharded = _filter_valid_vectors(vectors).withColumn("shard", shard)
    return keep(sharded.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    factor: float = 2.0,
    block_rows: int = 1024,
) -> DataFrame:
    """Find the top ``count`` neighbours by inner product for each ``(vec_id, embedding)`` query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties are broken by the smaller id. A query never matches its own id.

    Args:
        factor: Relaxation factor for the triangle inequality. With 1 the search is exact; larger
            values prune more subtrees at the cost of recall.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")

    def search_block(trees: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not trees.num_rows or not query_rows.num_rows:
            return _RESULT_SCHEMA.empty_table()
        points, radii, copies, ids = (
            trees[name][0].values.to_numpy() for name in _TREE_COLUMNS
        )
        tree = VantageTree(points.reshape(len(radii), -1), radii, copies, ids)
        query_ids, vectors = _to_ids_and_matrix(query_rows)
        query_indices, neighbour_ids, scores = tree.nearest(vectors, count + 1, factor)
        return pa.table(
            [query_ids[query_indices], neighbour_ids, scores], _RESULT_SCHEMA
        )

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    trees = index.withColumn("block", _explode_partition_ids(num_blocks))
    query_blocks = _filter_valid_vectors(queries).withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        trees.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
        .filter(F.col("vec_id") != F.col("query_id"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= count)
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, for tuning ``factor``."""
    total = exact.count()
    hits = exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return rows.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_partitions, 1)))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ``rows`` and a zero-padded matrix of their vectors."""
    ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    vectors = np.zeros((rows.num_rows, lengths.max()))
    vectors[expand_counts(lengths)] = pc.list_flatten(rows["embedding"]).to_numpy()
    return ids, vectors[first_indices]
