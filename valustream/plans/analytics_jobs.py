"""Analytics over scenario trajectories: clustering market paths and scoring odd valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valustream.functions.vectors import is_finite_vector, vector_sum
from valustream.operators.quality import latest_per_scenario_date
from valustream.plans.scenario_jobs import decoded_records
from valustream.schemas import N_DATES
from valustream.session import scratch_path
from valustream.sinks.files import write_table


def trajectory_features(valuations: DataFrame) -> DataFrame:
    """One 76-long feature vector per scenario: its standardised path of valuation sums.

    A date's level is the sum of the scenario's latest vector for that date.  Each path
    is centred on its own mean and scaled by its own spread, so clusters group shapes,
    not levels; dates a scenario lacks sit at its mean (zero after centring).
    """
    latest = latest_per_scenario_date(valuations.where(F.col("date").between(1, N_DATES)))
    levels = latest.where(is_finite_vector("mtms")).select("scenario", "date", vector_sum("mtms").alias("level"))
    stats = Window.partitionBy("scenario")
    spread = F.coalesce(F.nullif(F.stddev_pop("level").over(stats), F.lit(0.0)), F.lit(1.0))
    scaled = levels.select("scenario", "date", ((F.col("level") - F.avg("level").over(stats)) / spread).alias("z"))
    paths = scaled.groupBy("scenario").agg(F.map_from_entries(F.collect_list(F.struct("date", "z"))).alias("_m"))
    return paths.select(
        "scenario",
        F.transform(F.sequence(F.lit(1), F.lit(N_DATES)), lambda d: F.coalesce(F.col("_m")[d], F.lit(0.0))).alias("path"),
        F.size("_m").cast("int").alias("n_dates"),
    )


def trajectory_clusters(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Cluster scenarios by the shape of their 76-date paths with k-means (Spark ML).

    Output: ``scenario, cluster, n_dates, distance`` where ``distance`` is the Euclidean
    distance of the scenario's standardised path to its cluster centre.  With fewer scenarios
    than ``k`` there are only as many clusters as scenarios.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = trajectory_features(decoded_records(spark, tables_dir, ["timestamp"]))
    # k-means passes over the features many times; they are written once to the shared
    # checkpoint folder so every pass (and any recomputation after a lost executor) reads
    # files instead of decoding the log again.
    feats = write_table(feats, scratch_path(spark, "trajectory-features"))
    data = feats.select("scenario", "n_dates", "path", array_to_vector("path").alias("features"))
    n = data.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    assigned = model.transform(data).select("scenario", "n_dates", "path", F.col("cluster").cast("int"))
    # k centres of 76 doubles each: a fixed, tiny table.
    joined = assigned.join(F.broadcast(centres), "cluster")
    dist = F.sqrt(F.aggregate(
        F.zip_with("path", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return joined.select("scenario", "cluster", "n_dates", dist.alias("distance"))


def valuation_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each valuation record against its date's cross-section and its scenario's path.

    A record's level is the sum of its vector.  ``z_date`` is a robust z-score against all
    records of the same date (median and median absolute deviation, from mergeable
    quantile sketches); ``z_scenario`` a z-score against the scenario's other records
    (mean and standard deviation, exact and algebraic).  ``score`` is the larger magnitude;
    non-finite vectors score infinity, since they are bad pricing by definition.
    """
    recs = decoded_records(spark, tables_dir)
    lv = recs.select(
        "topic", "partition", "offset", "scenario", "date",
        F.when(is_finite_vector("mtms"), vector_sum("mtms")).alias("level"),
    )
    # Four aggregations and a join read the levels: write them once (narrow columns) to
    # the shared checkpoint folder rather than decoding the log four times.
    lv = write_table(lv, scratch_path(spark, "valuation-levels"))
    finite = lv.where(F.col("level").isNotNull() & ~F.isnan("level") & (F.abs("level") != F.lit(float("inf"))))
    med = finite.groupBy("date").agg(F.percentile_approx("level", 0.5, 10_000).alias("_med"))
    mad = (
        finite.join(med, "date")
        .groupBy("date")
        .agg(F.first("_med").alias("_med"), F.percentile_approx(F.abs(F.col("level") - F.col("_med")), 0.5, 10_000).alias("_mad"))
    )
    per_sc = finite.groupBy("scenario").agg(F.avg("level").alias("_mu"), F.stddev_pop("level").alias("_sd"))
    scored = lv.join(mad, "date", "left").join(per_sc, "scenario", "left")
    z_date = (F.col("level") - F.col("_med")) / (F.lit(1.4826) * F.nullif(F.col("_mad"), F.lit(0.0)))
    z_sc = (F.col("level") - F.col("_mu")) / F.nullif(F.col("_sd"), F.lit(0.0))
    inf = F.lit(float("inf"))
    return scored.select(
        "topic", "partition", "offset", "scenario", "date", "level",
        z_date.alias("z_date"), z_sc.alias("z_scenario"),
        F.when(F.col("level").isNull() | F.isnan("level") | (F.abs("level") == inf), inf)
        .otherwise(F.greatest(F.abs(F.coalesce(z_date, F.lit(0.0))), F.abs(F.coalesce(z_sc, F.lit(0.0)))))
        .alias("score"),
    )
