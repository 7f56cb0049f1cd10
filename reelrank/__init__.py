"""reelrank: recommendation data work as Spark jobs.

From tables of users, movies and timestamped ratings the library computes
popularity and cold-start statistics, evolving per-user interest profiles,
point-in-time training samples, embedding retrieval, click-model ranking and
category-diverse feeds for every user at once.  Feedback and exposure logs are
processed with Structured Streaming.

Every operator takes DataFrames and returns a DataFrame; constants of the
recommender become keyword parameters with the production value as default.
"""

NUM_CATEGORIES = 9
CATEGORIES = list(range(1, NUM_CATEGORIES + 1))
