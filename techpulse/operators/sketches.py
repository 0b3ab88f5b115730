"""Approximate and heavy-hitter summaries of the mention fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Groups of tasks whose frequent-items sketches are merged side by side before the last merge.
SKETCH_MERGERS = 64


def approx_distinct_repos(mention_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per term, an estimate of the number of distinct repository names.

    Each task keeps one fixed-size sketch per term and the sketches merge
    after the shuffle, so memory per term is bounded whatever the data size.
    """
    return (mention_rows.groupBy("matched_keyword")
            .agg(F.approx_count_distinct("repo_name", rsd).cast("double").alias("distinct_repos_estimate")))


def heavy_repositories(mention_rows: DataFrame, share_bp: int = 100, items: int | None = None) -> DataFrame:
    """Repositories holding at least ``share_bp`` basis points (1/10,000) of all
    mentions, with their estimated mention counts; the default is one percent.

    Each task summarises its names in a frequent-items sketch of at most ``items``
    names, and only these sketches are shuffled, so the cost does not grow with the
    number of repositories. Estimates are never below the count and exceed it by at
    most ``3.5 / items`` of all mentions. The default of ``items`` makes that a
    fiftieth of the threshold: every repository that reaches it is returned, and
    none that holds less than 98 % of it. Counts are exact while there are fewer
    repositories than ``items``.
    """
    items = items or -(-50 * 35_000 // share_bp)
    state = (mention_rows.select("repo_name", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGERS)).alias("merger"))
             .groupBy("merger").agg(F.expr(f"approx_top_k_accumulate(repo_name, {items})").alias("state"), F.count(F.lit(1)).alias("n"))
             .groupBy(F.lit("all").alias("all"))  # Spark cannot combine no states, so no rows must give no group
             .agg(F.expr(f"approx_top_k_combine(state, {items})").alias("state"), F.sum("n").alias("total")))
    most = 2 * 10_000 // share_bp
    return (state.select("total", F.expr(f"inline(approx_top_k_estimate(state, {most}))"))
            .where(F.col("count") * F.lit(10_000) >= F.col("total") * F.lit(share_bp))
            .select(F.col("item").alias("repository"), F.col("count").cast("double").alias("estimated_mentions")))
