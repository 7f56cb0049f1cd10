"""Embedding vectors: import and export of id-and-vector tables, and exact top-k search.

Exact top-k over all pairs is quadratic, so it is never expressed as a join
of queries with items.  Both sides are cut into blocks of bounded size; each
(query block, item block) pair is one row holding two matrices, scored by one
matrix product inside an Arrow task.  A task works through many pairs and keeps a
running top ``k`` for each query block, so neither tasks nor results grow with
the number of pairs.  A final per-query top-k merges what different tasks found.
The item side is broadcast when its measured size is below a limit, otherwise
the query blocks are shuffled to the item blocks like in any join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.interactions import VALID_RATINGS_SQL
from reelrank.sources.workspace import ensure_importable

DIMENSION = 16


# --- store ------------------------------------------------------------------------


def import_vectors(
    movie_factors: DataFrame, user_factors: DataFrame, dim: int = DIMENSION
) -> tuple[DataFrame, DataFrame]:
    """Latest export per ``(kind, id, model)``: valid vectors and rejected ones.

    A vector is valid with exactly ``dim`` finite numbers (zeros allowed).
    An invalid latest export rejects its key; an earlier valid export does
    not stand in for it.
    """
    raw = movie_factors.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "model", "exported_at", "features").unionByName(
        user_factors.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "model", "exported_at", "features")
    )
    latest = raw.groupBy("kind", "id", "model").agg(
        F.max_by(F.struct("exported_at", "features"), "exported_at").alias("l")
    ).select("kind", "id", "model", "l.exported_at", "l.features")
    parsed = latest.withColumn("values", F.from_json("features", "array<double>", {"allowNonNumericNumbers": "true"}))
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    reason = (
        F.when(F.col("values").isNull() | (F.size("values") != dim), "dimension")
        .when(~finite, "not_finite")
    )
    checked = parsed.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select(
        "kind", "id", "model", "exported_at", F.col("values").cast("array<float>").alias("vector")
    )
    rejects = checked.where(F.col("reason").isNotNull()).select("kind", "id", "model", "exported_at", "features", "reason")
    return valid, rejects


def export_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors as text: a JSON list per row, exactly re-importable."""
    return vectors.select("kind", "id", "model", "exported_at", F.to_json("vector").alias("features"))


def export_table(vectors: DataFrame, id_name: str, model: str) -> DataFrame:
    """A model's vectors (id, vector) as text, in the form that ``import_vectors`` reads."""
    return vectors.select(
        F.col("id").alias(id_name),
        F.lit(model).alias("model"),
        F.current_timestamp().alias("exported_at"),
        F.to_json("vector").alias("features"),
    )


def reimport_vectors(exported: DataFrame) -> DataFrame:
    return exported.select(
        "kind", "id", "model", "exported_at", F.from_json("features", "array<float>").alias("vector")
    )


def vectors_of(vectors: DataFrame, kind: str, model: str, id_name: str) -> DataFrame:
    return vectors.where((F.col("kind") == kind) & (F.col("model") == model)).select(
        F.col("id").alias(id_name), "vector"
    )


# --- vector arithmetic in Spark ---------------------------------------------------------


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, v: acc + v
    )


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column, b: Column) -> Column:
    return dot(a, b) / (norm(a) * norm(b))


def round_to(col: Column, digits: int) -> Column:
    scale = float(10**digits)
    return F.floor(col * scale + 0.5) / scale


# --- blocked exact top-k ----------------------------------------------------------------

BROADCAST_LIMIT_BYTES = 64 << 20
ITEM_BLOCK_BYTES = 16 << 20
QUERY_BLOCK = 256
#: Scores that a task holds at once, whatever the size of the blocks.
SCORES_AT_ONCE = 1 << 20


def _blocks(df: DataFrame, id_col: str, n_blocks: int, prefix: str) -> DataFrame:
    keyed = df.select(F.pmod(F.xxhash64(id_col), F.lit(n_blocks)).alias(f"{prefix}_block"), F.struct(id_col, "vector").alias("e"))
    return keyed.groupBy(f"{prefix}_block").agg(F.collect_list("e").alias("es")).select(
        f"{prefix}_block",
        F.transform("es", lambda e: e[id_col]).alias(f"{prefix}_ids"),
        F.flatten(F.transform("es", lambda e: e["vector"].cast("array<double>"))).alias(f"{prefix}_vecs"),
    )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores with their ids, ties to the lower id; missing ones are -inf."""
    if scores.shape[1] > k:
        # All that tie with the k-th must be compared by id.
        bar = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        width = max(k, int((scores >= bar).sum(axis=1).max()))
        pick = np.argpartition(-scores, width - 1, axis=1)[:, :width] if width < scores.shape[1] else np.arange(width)[None, :]
        scores = np.take_along_axis(scores, np.broadcast_to(pick, (len(scores), width)), axis=1)
        ids = np.take_along_axis(ids, np.broadcast_to(pick, (len(scores), width)), axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _score_blocks(k: int, digits: int, exclude_self: bool):
    scale = float(10**digits)

    def result(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        found = np.isfinite(scores)
        return pd.DataFrame({"qid": np.repeat(queries, found.sum(axis=1)), "iid": ids[found], "score": scores[found]})

    def run(batches):
        block, queries, best = None, None, None
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.q_block != block:
                    if best is not None:
                        yield result(queries, *best)
                    block, queries, best = row.q_block, np.asarray(row.q_ids, np.int64), None
                every = np.asarray(row.i_ids, np.int64)
                q = np.asarray(row.q_vecs, np.float64).reshape(len(queries), -1)
                vecs = np.asarray(row.i_vecs, np.float64).reshape(len(every), -1)
                width = max(1, SCORES_AT_ONCE // len(queries))
                for at in range(0, len(every), width):
                    items = every[at : at + width]
                    scores = np.floor((q @ vecs[at : at + width].T) * scale + 0.5) / scale
                    if exclude_self:
                        scores[queries[:, None] == items[None, :]] = -np.inf
                    ids = np.broadcast_to(items, scores.shape)
                    if best is not None:
                        scores, ids = np.hstack([best[0], scores]), np.hstack([best[1], ids])
                    best = _best(scores, ids, k)
        if best is not None:
            yield result(queries, *best)

    return run


def block_pairs(queries: DataFrame, items: DataFrame, query_block: int, item_bytes: int) -> DataFrame | None:
    """Rows of a query block and an item block each; None if a side is empty.

    The pairs of one query block stand together if the items are broadcast.
    """
    n_items, length = items.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries = queries.count()
    if n_items == 0 or n_queries == 0:
        return None
    size = n_items * length * 8
    n_ib, n_qb = max(1, math.ceil(size / item_bytes)), math.ceil(n_queries / query_block)
    iblocks = _blocks(items.select("iid", "vector"), "iid", n_ib, "i")
    tasks = min(n_qb, 4 * queries.sparkSession.sparkContext.defaultParallelism)
    qblocks = _blocks(queries.select("qid", "vector"), "qid", n_qb, "q").repartition(tasks)
    pairs = qblocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("i_block"))
    if size <= BROADCAST_LIMIT_BYTES:
        iblocks = F.broadcast(iblocks)
    return pairs.join(iblocks, "i_block").select("q_block", "q_ids", "q_vecs", "i_ids", "i_vecs")


def top_k_by_dot(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    digits: int = 6,
    exclude_self: bool = False,
    query_block: int = QUERY_BLOCK,
    item_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Exact top ``k`` items per query by ``round(dot, digits)``, ties to the lower item id.

    ``queries``: ``qid, vector``; ``items``: ``iid, vector``, all of one length.  Returns
    ``qid, rank, iid, score``.
    """
    spark = queries.sparkSession
    ensure_importable(spark)
    pairs = block_pairs(queries, items, query_block, item_bytes)
    if pairs is None:
        return spark.createDataFrame([], "qid bigint, rank int, iid bigint, score double")
    partial = pairs.mapInPandas(_score_blocks(k, digits, exclude_self), "qid long, iid long, score double")
    w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("iid"))
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("qid", F.col("rank").cast("int").alias("rank"), "iid", "score")
    )


def unit(vectors: DataFrame) -> DataFrame:
    """Vectors scaled to unit length; zero vectors have no direction and drop out."""
    n = norm(F.col("vector"))
    return vectors.where(n > 0).withColumn(
        "vector", F.transform("vector", lambda x: (x.cast("double") / n))
    )


def similar_items(movie_vectors: DataFrame, k: int = 20, include_self: bool = True) -> DataFrame:
    """For every movie with a vector, the ``k`` most cosine-similar movies."""
    u = unit(movie_vectors.select(F.col("movie_id").alias("id"), "vector"))
    res = top_k_by_dot(
        u.select(F.col("id").alias("qid"), "vector"),
        u.select(F.col("id").alias("iid"), "vector"),
        k,
        exclude_self=not include_self,
    )
    return res.select(
        F.col("qid").alias("movie_id"), "rank", F.col("iid").alias("similar_movie_id"), F.col("score").alias("cosine")
    )


def recall_by_cosine(user_vectors: DataFrame, movie_vectors: DataFrame, k: int = 50) -> DataFrame:
    """For every user with a vector, the ``k`` movies of highest cosine; rated ones stay."""
    uq = unit(user_vectors.select(F.col("user_id").alias("id"), "vector"))
    mi = unit(movie_vectors.select(F.col("movie_id").alias("id"), "vector"))
    res = top_k_by_dot(uq.select(F.col("id").alias("qid"), "vector"), mi.select(F.col("id").alias("iid"), "vector"), k)
    return res.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("movie_id"), F.col("score").alias("cosine"))


def recall_by_inner_product(
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    rated: DataFrame,
    k: int = 100,
    exclude_first: bool = False,
) -> DataFrame:
    """Exact top ``k`` movies per user by inner product, then minus rated movies.

    The cut comes first by default, so lists can be shorter than ``k``; with
    ``exclude_first`` the search keeps ``k`` plus the user's rated count and
    the removal happens before the final cut.
    """
    rated = rated.select("user_id", "movie_id").distinct()
    q = user_vectors.select(F.col("user_id").alias("qid"), "vector")
    i = movie_vectors.select(F.col("movie_id").alias("iid"), "vector")
    if exclude_first:
        most = rated.groupBy("user_id").count().agg(F.max("count")).collect()[0][0] or 0
        res = top_k_by_dot(q, i, k + int(most))
    else:
        res = top_k_by_dot(q, i, k)
    res = res.select(F.col("qid").alias("user_id"), F.col("rank").alias("cut"), F.col("iid").alias("movie_id"), "score")
    kept = res.join(rated, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("cut")
    out = kept.withColumn("rank", F.row_number().over(w).cast("int"))
    if exclude_first:
        out = out.where(F.col("rank") <= k)
    return out.select("user_id", "movie_id", "rank", "score")


def seen_item_affinity(
    user_vectors: DataFrame, movie_vectors: DataFrame, rated: DataFrame, k: int = 50
) -> DataFrame:
    """Per user, the ``k`` rated movies closest by cosine to the user's vector."""
    def nz(df: DataFrame) -> DataFrame:
        return df.where(norm(F.col("vector")) > 0)

    pairs = rated.select("user_id", "movie_id").distinct()
    pairs = pairs.join(nz(user_vectors).select("user_id", F.col("vector").alias("u")), "user_id").join(
        nz(movie_vectors).select("movie_id", F.col("vector").alias("m")), "movie_id"
    )
    scored = pairs.select("user_id", "movie_id", round_to(cosine(F.col("u"), F.col("m")), 6).alias("cosine"))
    w = Window.partitionBy("user_id").orderBy(F.desc("cosine"), F.asc("movie_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "movie_id", "cosine")
    )


VECTOR_STORE_SQL = """
WITH raw AS (
  SELECT 'movie' AS kind, movie_id AS id, model, exported_at, features FROM movie_factors
  UNION ALL
  SELECT 'user' AS kind, user_id AS id, model, exported_at, features FROM user_factors
),
latest AS (
  SELECT kind, id, model, max(exported_at) AS exported_at, arg_max(features, exported_at) AS features
  FROM raw GROUP BY kind, id, model
),
parsed AS (SELECT *, TRY_CAST(features AS DOUBLE[]) AS vals FROM latest)
SELECT kind, id, model, exported_at, CAST(vals AS FLOAT[]) AS vector
FROM parsed
WHERE vals IS NOT NULL AND len(vals) = 16 AND list_bool_and(list_transform(vals, lambda x: isfinite(x)))
"""


def _pairs_sql(user_kind: str, model: str, metric: str) -> str:
    score = (
        "list_dot_product(q.v, i.v)"
        if metric == "dot"
        else "list_dot_product(q.v, i.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(i.v, i.v)))"
    )
    nz = "" if metric == "dot" else "AND list_dot_product(q.v, q.v) > 0 AND list_dot_product(i.v, i.v) > 0"
    return f"""
WITH s AS ({VECTOR_STORE_SQL}),
q AS (SELECT id, CAST(vector AS DOUBLE[]) AS v FROM s WHERE kind = '{user_kind}' AND model = '{model}'),
i AS (SELECT id, CAST(vector AS DOUBLE[]) AS v FROM s WHERE kind = 'movie' AND model = '{model}'),
p AS (
  SELECT q.id AS qid, i.id AS iid,
         floor(({score}) * 1000000.0::DOUBLE + 0.5::DOUBLE) / 1000000.0::DOUBLE AS score
  FROM q, i WHERE TRUE {nz}
)"""


SIMILAR_ITEMS_SQL = _pairs_sql("movie", "item2vec", "cosine") + """
SELECT qid AS movie_id, CAST(rank AS INTEGER) AS rank, iid AS similar_movie_id, score AS cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, iid) AS rank FROM p
) WHERE rank <= 20
"""

RECALL_BY_COSINE_SQL = _pairs_sql("user", "als", "cosine") + """
SELECT qid AS user_id, CAST(rank AS INTEGER) AS rank, iid AS movie_id, score AS cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, iid) AS rank FROM p
) WHERE rank <= 50
"""

RECALL_BY_INNER_PRODUCT_SQL = _pairs_sql("user", "tower", "dot") + f""",
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, iid) AS cut FROM p)
  WHERE cut <= 100
),
kept AS (
  SELECT * FROM top
  WHERE NOT EXISTS (SELECT 1 FROM ({VALID_RATINGS_SQL}) r WHERE r.user_id = top.qid AND r.movie_id = top.iid)
)
SELECT qid AS user_id, iid AS movie_id,
       CAST(row_number() OVER (PARTITION BY qid ORDER BY cut) AS INTEGER) AS rank, score
FROM kept
"""

SEEN_ITEM_AFFINITY_SQL = _pairs_sql("user", "als", "cosine") + f""",
seen AS (
  SELECT * FROM p
  WHERE EXISTS (SELECT 1 FROM ({VALID_RATINGS_SQL}) r WHERE r.user_id = p.qid AND r.movie_id = p.iid)
)
SELECT qid AS user_id, CAST(rank AS INTEGER) AS rank, iid AS movie_id, score AS cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, iid) AS rank FROM seen
) WHERE rank <= 50
"""
