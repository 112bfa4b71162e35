"""K-means clustering of operators into peer groups by account mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.concurrency import run_concurrently
from quarterbook.functions.money import in_range
from quarterbook.operators.accounts import account_code
from quarterbook.operators.filings import aggregate_current_filings
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ranking import rank_all
from quarterbook.sources.workspace import materialize, save

ACCOUNT_LEVEL = 4
KMEANS_SEEDS = (1, 2, 3)


def cluster_operators(
    ledger: DataFrame, output_dir: str, num_clusters: int = 7, num_partitions: int = 8
) -> DataFrame:
    """Return each operator's ``cluster_no`` and its ``distance`` to the cluster centroid.

    Saves the centroids to ``output_dir/clusters``, one row per cluster and account, along with
    the cluster size. K-means runs on ``num_partitions`` partitions, and a given partition count
    produces the same clusters in any environment.
    """
    account_shares = materialize(account_mix(ledger), "account-mix")
    assignments = _assign_clusters(account_shares, num_clusters, num_partitions)
    clustered_shares = account_shares.join(assignments, "operator_id")
    # Safe to broadcast: every broadcast in this module has one row per cluster or dimension.
    cluster_sizes = assignments.groupBy("cluster_no").agg(F.count("*").alias("size"))
    centroids = (
        clustered_shares.groupBy("cluster_no", "account")
        .agg(F.sum("share").alias("shares"))
        .join(F.broadcast(cluster_sizes), "cluster_no")
        .select(
            "cluster_no",
            "size",
            "account",
            (F.col("shares") / F.col("size")).alias("mean"),
        )
    )
    return _compute_centroid_distances(
        clustered_shares, save(centroids, f"{output_dir}/clusters")
    )


def account_mix(ledger: DataFrame, level: int = ACCOUNT_LEVEL) -> DataFrame:
    """Return each account's ``share`` of its operator's absolute volume at one account level."""
    abs_amount = F.when(in_range("valor_despesas"), F.abs("valor_despesas"))
    operator_total = F.sum("moved").over(Window.partitionBy("operator_id"))
    account = F.when(F.length(account_code()) == level, account_code()).alias("account")
    return (
        aggregate_current_filings(ledger, [account], F.sum(abs_amount).alias("moved"))
        .groupBy("operator_id", "account")
        .agg(F.sum("moved").alias("moved"))
        .filter(F.isnotnull("account") & (F.col("moved") > 0))
        .withColumn(
            "share", F.col("moved").cast("double") / operator_total.cast("double")
        )
        .drop("moved")
    )


def _assign_clusters(
    account_shares: DataFrame, num_clusters: int, num_partitions: int
) -> DataFrame:
    """Return ``(operator_id, cluster_no)`` from the lowest-cost of several k-means runs."""
    num_operators = account_shares.select("operator_id").distinct().count()
    if num_operators == 0:
        return account_shares.select("operator_id", F.lit(1).alias("cluster_no"))

    # K-means initialization depends on partitioning and row order, so make both deterministic.
    features_df = _build_feature_vectors(account_shares).repartition(
        num_partitions, "operator_id"
    )
    features_df = features_df.sortWithinPartitions("operator_id").persist()
    try:
        estimators = (
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3)
            for seed in KMEANS_SEEDS
        )
        models = run_concurrently(
            account_shares.sparkSession,
            *(partial(kmeans.fit, features_df) for kmeans in estimators),
        )
        best_model = min(
            models,
            key=lambda model: round(model.summary.trainingCost / num_operators, 9),
        )
        cluster_no = (F.col("prediction") + 1).alias("cluster_no")
        return materialize(
            best_model.transform(features_df).select("operator_id", cluster_no),
            "clusters",
        )
    finally:
        features_df.unpersist()


def _build_feature_vectors(account_shares: DataFrame) -> DataFrame:
    """Assemble each operator's shares into a sparse vector with one dimension per account."""
    account_indices = rank_all(account_shares.select("account").distinct(), ["account"])
    index = (F.col("rank_no") - 1).cast("int").alias("index")
    entries = F.sort_array(F.collect_list(F.struct(index, "share")))
    # No built-in function creates a sparse vector, so parse one from its serialized form.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(account_indices.count()).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("features")))
    return (
        lookup_join(account_shares, account_indices, ["account"], "inner")
        .groupBy("operator_id")
        .agg(
            F.from_json(vector_json, StructType().add("features", VectorUDT())).alias(
                "point"
            )
        )
        .select("operator_id", "point.features")
    )


def _compute_centroid_distances(
    clustered_shares: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute Euclidean distances from sparse rows, treating missing accounts as zero shares."""
    # Sum as decimals so that the remainder is exactly zero when no accounts are missing.
    squared_norm = F.sum(F.pow("mean", 2).cast("decimal(28,26)"))
    centroid_norms = centroids.groupBy("cluster_no").agg(squared_norm.alias("whole"))
    distance = F.sqrt(F.col("own") + (F.col("whole") - F.col("covered")).cast("double"))
    return (
        lookup_join(clustered_shares, centroids, ["cluster_no", "account"], "inner")
        .groupBy("operator_id", "cluster_no")
        .agg(
            F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("own"),
            squared_norm.alias("covered"),
        )
        .join(F.broadcast(centroid_norms), "cluster_no")
        .select("operator_id", "cluster_no", distance.alias("distance"))
    )
