"""Whitening against a full decomposition of the covariance matrix."""

import numpy as np

from reelrank.llm import whitening


def plain(x, count):
    values, ways = np.linalg.eigh(np.cov(x.T, bias=True))
    return values[::-1][:count], ways[:, ::-1][:, :count]


def test_components_of_hard_spectra():
    rng = np.random.default_rng(1)
    ways = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    for values in (np.linspace(50, 60, 200), np.r_[1e4, 400, np.linspace(50, 60, 198)], np.r_[np.geomspace(1e5, 1, 60), np.zeros(140)], np.r_[np.full(30, 9.0), np.full(170, 8.0)]):
        matrix, passes = (ways * values) @ ways.T, []

        def product(columns):
            passes.append(1)
            return np.vstack([matrix @ columns, np.full(columns.shape[1], values.sum())])

        found, variances, trace = whitening.principal_components(product, 200, 20)
        assert np.allclose(variances, np.sort(values)[::-1][:20], rtol=1e-10) and trace == values.sum()
        assert np.linalg.norm(matrix @ found - found * variances, axis=0).max() < 1e-11 * values.max()
        assert len(passes) < 150


def test_whitening_of_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 40)) @ rng.normal(size=(40, 40)) + 1000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(-1, None, "clash"), (-2, [], "clash"), (None, [1.0], "clash")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>, n string").repartition(3)
    found = whitening.fit(vectors, 10)
    variances, components = plain(x, 10)
    assert found.n == 3000 and np.allclose(found.variances, variances) and np.allclose(np.abs((found.components * components).sum(axis=0)), 1)
    white = np.array(vectors.where("size(vector) = 40").select(found.of("vector").alias("w")).toPandas()["w"].to_list())
    assert np.abs(np.cov(white.T, bias=True) - np.eye(10)).max() < 1e-8 and found.identity_error < 1e-8
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3 + [(2, None)], "vec_id long, vector array<double>")
    assert whitening.fit(same).variances.size == 0 and whitening.fit(same.limit(0)).n == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(5)], "vec_id long, vector array<double>")
    assert np.allclose(whitening.fit(line).variances, [10.0])


def test_query(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").toPandas()
    x = np.floor(64 * np.stack(table["embedding"]).astype(float)).astype(np.int64) + 1_000_000
    variances, components = plain(x, 32)
    white = (x - x.mean(axis=0)) @ components / np.sqrt(variances)
    got = whitening.whitened_embeddings(spark, odd).toPandas()
    assert len(got) == 32 * len(x) and (got["n"] == len(x)).all() and got["identity_error"].max() < 1e-9
    deviation = dict(zip(table["vec_id"], ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    assert (got["vec_id"].map(deviation) == got["deviation"]).all()
    expected = {(i, k + 1): w for i, row in zip(table["vec_id"], np.abs(white)) for k, w in enumerate(row)}
    for r in got.itertuples():
        assert abs(abs(r.whitened) - expected[r.vec_id, r.component]) < 1e-7 and np.isclose(r.explained, variances[r.component - 1] / x.var(axis=0).sum())
