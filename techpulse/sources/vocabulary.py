"""Vocabularies of technology terms."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from techpulse.schemas import TERM_LIST
from techpulse.sources.tables import read_parquet


def load_terms(spark: SparkSession, path: str, list_name: str = "default") -> list[str]:
    """Terms of one named list in position order, as stored (no case folding
    or trimming); a term listed twice is kept once, at its first position."""
    rows = (read_parquet(spark, path, TERM_LIST)
            .filter(F.col("list_name") == list_name)
            .filter(F.col("term").isNotNull())
            .select("position", "term")
            .orderBy("position")
            .collect())
    terms: list[str] = []
    seen: set[str] = set()
    for row in rows:
        if row.term not in seen:
            seen.add(row.term)
            terms.append(row.term)
    return terms
