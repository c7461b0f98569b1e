"""Cluster vendors by their mix of accruals, adjustments, bills and payments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import aggregate
from ledgerloom.functions.measures import MEASURE_BY_CLASS
from ledgerloom.scaling.staging import materialize

SHARE_COLUMNS = [f"{name}_share" for name in MEASURE_BY_CLASS]


def cluster_vendors(
    reportable_lines: DataFrame,
    num_clusters: int = 4,
    min_rows: int = 10,
    num_runs: int = 2,
) -> DataFrame:
    """Return the class shares and k-means `cluster` of each vendor with at least `min_rows` rows.

    K-means can converge to a poor local optimum, so it is run with `num_runs` different seeds and
    the model with the lowest training cost is used.
    """
    share_exprs = [
        f"avg(int(class_name = '{name}')) AS {name}_share" for name in MEASURE_BY_CLASS
    ]
    vendor_stats = aggregate(
        reportable_lines, ["vendor"], *share_exprs, "count(*) AS n"
    )
    vendors = materialize(vendor_stats.where(f"n >= {min_rows}").drop("n"))
    if len(vendors.select(SHARE_COLUMNS).distinct().take(2)) < 2:
        return vendors.withColumn("cluster", F.lit(0))
    points = vendors.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    kmeans = KMeans(k=num_clusters, predictionCol="cluster", tol=5e-3)
    models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def cluster_report(clustered: DataFrame) -> DataFrame:
    """Report each cluster's vendor count and mean class shares."""
    mean_exprs = [f"avg({share}) AS {share}" for share in SHARE_COLUMNS]
    return aggregate(clustered, ["cluster"], "count(*) AS vendors", *mean_exprs)
