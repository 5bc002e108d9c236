"""Sorting texts into groups of similar letter mix, without labels."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charstats.functions.text import ALPHABET
from charstats.operators.kernels import letter_vector
from charstats.plans.workspace import ensure_checkpoint_dir


def letter_mix_groups(df: DataFrame, key: str, col: str = "text", groups: int = 4, tries: int = 5) -> DataFrame:
    """``(key, group, distance)``: each text's group, numbered from 0, and how far its letter mix is from the group's.

    A text's mix is its 26 letter shares in percent, and a group's is the mean of
    its texts' mixes. K-means is run ``tries`` times from different starts until
    nothing moves, and the tightest grouping is kept. Texts without letters have
    no row. With fewer different mixes than ``groups`` there are fewer groups.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.select(F.col(key).alias("key"), letter_vector(col).alias("n"))
    counted = counted.withColumn("total", F.aggregate("n", F.lit(0).cast("bigint"), lambda s, n: s + n)).where("total > 0")
    # 26 numbers for each text, which every round reads again.
    mixes = counted.select("key", F.transform("n", lambda n: n / F.col("total") * 100).alias("mix")).checkpoint()
    different = mixes.select("mix").distinct().limit(groups).count()
    if different < 2:
        sorted_in = mixes.withColumn("group", F.lit(0))
    else:
        points = mixes.withColumn("features", array_to_vector("mix"))
        models = [KMeans(k=different, maxIter=200, tol=1e-6, seed=seed, predictionCol="group").fit(points) for seed in range(tries)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        sorted_in = best.transform(points).select("key", "group", "mix").checkpoint()
    means = sorted_in.groupBy("group").agg(F.array(*[F.avg(F.col("mix")[i]) for i in range(len(ALPHABET))]).alias("mean"))
    squares = F.aggregate(F.zip_with("mix", "mean", lambda x, m: (x - m) * (x - m)), F.lit(0.0), lambda s, d: s + d)
    # One row for each group.
    return sorted_in.join(F.broadcast(means), "group").select(F.col("key").alias(key), "group", F.sqrt(squares).alias("distance"))
