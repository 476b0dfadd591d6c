"""Cluster sellers by behaviour, as an alternative to the fixed size-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermart.functions.measures import in_catalog, is_set
from offermart.operators.staging import stage
from offermart.params import DEFAULTS, Params
from offermart.sources.schemas import DOMAIN, SELLER
from offermart.sources.slices import filter_qualifying_sales
from offermart.sources.warehouse import Warehouse

PROFILE_DAYS = 90


def build_seller_profiles(sales: DataFrame) -> DataFrame:
    """Compute each seller's line count, domain count, and shares of catalog and eligible lines."""
    return sales.groupBy(SELLER).agg(
        F.count("*").alias("line_count"),
        F.count_distinct(DOMAIN).alias("domain_count"),
        (F.count_if(in_catalog()) / F.count("*")).alias("bb_share"),
        (F.count_if(is_set("ite_var_opt_elegible")) / F.count("*")).alias(
            "eligible_share"
        ),
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a `cluster_id` using k-means on both log counts and both shares, all standardised."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features = F.array(
        F.log1p("line_count"), F.log1p("domain_count"), "bb_share", "eligible_share"
    )
    features_df = profiles.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(features_df).transform(features_df)
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=1, maxIter=40, tol=0.01, solver="row").fit(scaled)
    return model.transform(scaled).selectExpr(
        *profiles.columns, "prediction AS cluster_id"
    )


def seller_behaviour_clusters(
    spark: SparkSession, source_dir: str, params: Params = DEFAULTS, clusters: int = 5
) -> DataFrame:
    """Cluster sellers by sales volume, domain count and catalog usage over the last 90 days."""
    bids = Warehouse(spark, source_dir)["bids"]
    sales = filter_qualifying_sales(bids, params, params.last_days(PROFILE_DAYS))
    return cluster_profiles(stage(build_seller_profiles(sales)), clusters)
