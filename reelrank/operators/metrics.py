"""Classification metrics of scored rows, computed in one aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_metrics(scored: DataFrame, threshold: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """``n, accuracy, precision, recall, f1`` for ``score > threshold`` against ``target``.

    A ratio with a zero denominator is NULL; f1 is NULL when precision or
    recall is NULL or both are 0.
    """
    pred = F.col("score") > threshold
    truth = F.col("target") == 1
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == truth).alias("correct"),
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & truth).alias("fn"),
    ]
    counts = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = counts.select(
        *(by or []),
        "n",
        F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull() & ((F.col("precision") + F.col("recall")) > 0),
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1)
