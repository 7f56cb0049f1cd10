"""Vector import and exact blocked top-k search against DuckDB statements."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import vectors
from reelrank.plans import jobs
from tests.oracle import assert_same

CASES = [
    (jobs.vector_store_job, vectors.VECTOR_STORE_SQL),
    (jobs.similar_items_job, vectors.SIMILAR_ITEMS_SQL),
    (jobs.recall_by_cosine_job, vectors.RECALL_BY_COSINE_SQL),
    (jobs.recall_by_inner_product_job, vectors.RECALL_BY_INNER_PRODUCT_SQL),
    (jobs.seen_item_affinity_job, vectors.SEEN_ITEM_AFFINITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def test_blocks_do_not_change_the_answer(spark):
    rng = np.random.default_rng(1)
    q = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(37)]
    it = [(100 + i, [float(x) for x in rng.normal(size=4)]) for i in range(53)]
    # a duplicate vector makes a tie that only the id can break
    it.append((7, it[0][1]))
    qdf = spark.createDataFrame(q, "qid long, vector array<double>")
    idf = spark.createDataFrame(it, "iid long, vector array<double>")
    a = vectors.top_k_by_dot(qdf, idf, 5).orderBy("qid", "rank").collect()
    b = vectors.top_k_by_dot(qdf, idf, 5, query_block=4, item_bytes=7 * 32).orderBy("qid", "rank").collect()
    assert a == b
    for qid, qv in q:
        scores = sorted(
            ((-np.floor(np.dot(qv, iv) * 1e6 + 0.5) / 1e6, iid) for iid, iv in it)
        )[:5]
        got = [(r.iid) for r in a if r.qid == qid]
        assert got == [s[1] for s in scores]


def test_tasks_do_not_grow_with_block_pairs(spark):
    rows = spark.range(3000).selectExpr("id as qid", "id as iid", "array(1.0D * id, 1.0D) as vector")
    pairs = vectors.block_pairs(rows, rows, query_block=2, item_bytes=1600)
    assert pairs.count() > 20_000
    assert pairs.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism


def test_memory_does_not_grow_with_the_item_block():
    rng = np.random.default_rng(2)
    q, items = rng.normal(size=(256, 4)), rng.normal(size=(60_000, 4))
    pair = pd.DataFrame({"q_block": [0], "q_ids": [np.arange(256)], "q_vecs": [q.ravel()], "i_ids": [np.arange(60_000)], "i_vecs": [items.ravel()]})
    tracemalloc.start()
    found = pd.concat(vectors._score_blocks(5, 6, False)([pair]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    for query in (0, 100, 255):
        scores = np.floor(items @ q[query] * 1e6 + 0.5) / 1e6
        assert found[found["qid"] == query]["iid"].tolist() == np.lexsort((np.arange(60_000), -scores))[:5].tolist()


def test_trained_vectors_find_neighbours(spark, tmp_path):
    """Made-up ratings: each user watches one of five groups of ten movies, and likes it."""
    rng = np.random.default_rng(3)
    start = dt.datetime(2025, 1, 1)
    ratings = []
    for user in range(400):
        liked, other = user % 5, int(rng.integers(0, 5))
        ratings += [(user, int(10 * liked + rng.integers(0, 10)), 5, start + dt.timedelta(minutes=k)) for k in range(20)]
        ratings += [(user, int(10 * other + rng.integers(0, 10)), 5 if other == liked else 1, start + dt.timedelta(days=1, minutes=k)) for k in range(5)]
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating int, rated_at timestamp").write.parquet(f"{tmp_path}/ratings.parquet")
    movies = [(m, f"Movie {m}", f"Genre {m}") for m in range(49)]
    spark.createDataFrame(movies, "movie_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    found = jobs.embedding_search_job(spark, str(tmp_path)).toPandas()
    similar, nearest = (found[found["source"] == source] for source in ("item2vec", "als"))
    assert (similar.groupby("id").size() == 20).all() and similar["id"].nunique() == 49
    assert (nearest.groupby("id").size() == 49).all() and nearest["id"].nunique() == 400
    assert (found["genres"] == "Genre " + found["movie_id"].astype(str)).all()
    for rows in (similar, nearest):
        assert (rows.sort_values(["id", "rank"]).groupby("id")["cosine"].diff().dropna() <= 0).all()
    near = similar[(similar["rank"] <= 9) & (similar["id"] != similar["movie_id"])]
    assert (near["id"] // 10 == near["movie_id"] // 10).mean() > 0.4
    first = nearest[nearest["rank"] <= 9]
    assert (first["id"] % 5 == first["movie_id"] // 10).mean() > 0.6


def test_export_round_trip(spark, sf01):
    t = jobs.Tables(spark, sf01)
    valid, rejects = vectors.import_vectors(t.movie_factors, t.user_factors)
    back = vectors.reimport_vectors(vectors.export_vectors(valid))
    assert valid.exceptAll(back).count() == 0 and back.exceptAll(valid).count() == 0
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {"dimension", "not_finite"}
    assert rejects.join(valid, ["kind", "id", "model"], "left_semi").count() == 0
    assert valid.where(F.size("vector") != 16).count() == 0
