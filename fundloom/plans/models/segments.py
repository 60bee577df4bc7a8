"""Investor segmentation by transaction behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.sql import exprs
from fundloom.functions.vocabulary import IS_REDEMPTION, IS_SIP
from fundloom.session import materialize

# Transaction frequency, total amount and type mix. Log scaling keeps pooled accounts from dominating.
FEATURES = (
    "log1p(n_transactions)",
    "log1p(least(total_amount, 1e308))",
    "sip_share",
    "redemption_share",
)


def segment_investors(
    transactions: DataFrame, n_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each investor's transaction metrics and `segment`, assigned by k-means on the standardized `FEATURES`.

    Segments are numbered by ascending transaction frequency, so the labels are stable between runs.
    """
    investors = materialize(
        transactions.where("investor_id IS NOT NULL")
        .groupBy("investor_id")
        .agg(
            *exprs(
                "count(*) AS n_transactions",
                "sum(amount) AS total_amount",
                f"count_if({IS_SIP}) / count(*) AS sip_share",
                f"count_if({IS_REDEMPTION}) / count(*) AS redemption_share",
            )
        )
    )
    feature_stats = investors.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURES)
    ).first()
    scaled_features = [
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return investors.selectExpr("*", "0 AS segment")
    features_df = investors.withColumn(
        "features", array_to_vector(F.array(*exprs(*scaled_features)))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.02).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    return model.transform(features_df).selectExpr(
        *investors.columns, f"array({segment_ids})[prediction] AS segment"
    )
