"""Leaderboards: ranked top-k lists, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPO_URL_PREFIX = "https://github.com/"


def top_n(totals: DataFrame, name_col: str, n: int = 10, count_col: str = "count") -> DataFrame:
    """The ``n`` rows with the highest count, ties broken by name descending
    (code-point order), with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end, so
    only ``n`` rows per partition move.
    """
    order = [F.desc(count_col), F.desc(name_col)]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), name_col, count_col)


def top_n_per_group(totals: DataFrame, group_col: str, name_col: str, n: int,
                    count_col: str = "count") -> DataFrame:
    """Per group, the ``n`` highest counts, ties by name descending.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each input partition sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(group_col).orderBy(F.desc(count_col), F.desc(name_col))
    return (totals.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select(group_col, "rank", name_col, count_col))


def top_name(totals: DataFrame, name_col: str, count_col: str = "count", default: str = "-") -> DataFrame:
    """One row: the name ranked first (highest count, then name descending),
    or ``default`` when there is none."""
    best = F.max(F.struct(F.col(count_col), F.col(name_col)))
    return totals.agg(F.coalesce(best[name_col], F.lit(default)).alias("top_technology"))


def select_names(board: DataFrame, chosen: Sequence[str], name_col: str = "keyword") -> DataFrame:
    """Rows of an already cut leaderboard whose name is one of ``chosen``
    (exact match); an empty choice keeps every row."""
    if not chosen:
        return board
    return board.filter(F.col(name_col).isin(list(chosen)))


def with_repo_links(board: DataFrame, repo_col: str = "repository") -> DataFrame:
    """Add ``url``: the web address of each repository, name unchanged."""
    return board.withColumn("url", F.concat(F.lit(REPO_URL_PREFIX), F.col(repo_col)))
