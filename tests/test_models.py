"""The click ranker on planted preferences, and versioned weights."""

import datetime as dt

import numpy as np
import pytest
from reelrank.operators import catalog, interactions, interest, metrics, samples
from reelrank.sources import stores

GENRES = ["Action", "Comedy", "Animation", "Horror", "Documentary", "Drama", "War", "Musical", "Sci-Fi"]


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up ratings: 300 users, 180 movies in nine categories, 100 events each,
    80% of a user's events in two favourite categories."""
    rng = np.random.default_rng(11)
    movies = [(m, f"Movie {m} (19{50 + m % 40})", GENRES[m % 9]) for m in range(180)]
    genre_map = [(g, i + 1) for i, g in enumerate(GENRES)]
    t0 = dt.datetime(2025, 1, 1)
    ratings = []
    for u in range(300):
        fav = rng.choice(9, size=2, replace=False)
        for e in range(100):
            if rng.random() < 0.8:
                cat = fav[rng.integers(0, 2)]
            else:
                cat = rng.integers(0, 9)
            movie = int(cat + 9 * rng.integers(0, 20))
            ratings.append((u, movie, int(rng.integers(3, 6)), t0 + dt.timedelta(minutes=u * 1000 + e)))
    m = spark.createDataFrame(movies, "movie_id long, title string, genres string")
    g = spark.createDataFrame(genre_map, "genre string, category int")
    r = spark.createDataFrame(ratings, "user_id long, movie_id long, rating int, rated_at timestamp")
    info = catalog.movie_info(m, g)
    filtered = interactions.filter_active(interactions.known_ratings(r, m))
    fhist = samples.filtered_history(filtered, info)
    vocab = samples.fit_vocabulary(filtered, info)
    trace = interest.interest_trace(fhist)
    negs = samples.negative_samples(fhist, vocab)
    rows = samples.training_samples(fhist, trace, vocab, info, negs).cache()
    return rows, vocab


def test_versions_keep_their_weights(spark, tmp_path):
    root = str(tmp_path / "weights")
    for name, weight in (("fm", 0.5), ("fm", 0.25), ("other", 1.0)):
        stores.save_version(spark.createDataFrame([("user", 0, weight)], "table string, id long, lin double"), root, name)
    assert sorted(map(tuple, stores.versions(spark, root).collect())) == [("fm", 1, False), ("fm", 2, True), ("other", 1, True)]
    assert stores.load_version(spark, root, "fm").first().lin == 0.25
    assert stores.load_version(spark, root, "fm", 1).first().lin == 0.5
