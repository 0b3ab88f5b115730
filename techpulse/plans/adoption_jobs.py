"""How technologies travel between repositories: who brings a term along, and what it replaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from techpulse.functions.times import utc_day
from techpulse.plans.mention_jobs import message_mentions


def _week(day: Column) -> Column:
    """The Monday on or before a day."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def technology_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: the repositories that mention it, and how many of them got it from
    an account that had mentioned it elsewhere before (``carried``).

    A repository's first mention of a term introduces it. To tell whether its
    author knew the term, the two repositories where each account mentioned it
    first are enough: one of them is another repository, if there is any.
    """
    mentions = message_mentions(spark, data_dir)
    first = F.min(F.struct("event_time", "partition", "offset", "actor_login"))
    introduced = (mentions.groupBy("matched_keyword", "repo_name").agg(first.alias("first"))
                  .select("matched_keyword", "repo_name", "first.event_time", "first.actor_login"))
    order = Window.partitionBy("actor_login", "matched_keyword").orderBy("known_since", "known_in")
    known = (mentions.where("actor_login <> ''").groupBy("actor_login", "matched_keyword", F.col("repo_name").alias("known_in"))
             .agg(F.min("event_time").alias("known_since")).withColumn("place", F.row_number().over(order)).where("place <= 2")
             .groupBy("actor_login", "matched_keyword")
             .agg(F.min(F.struct("place", "known_in", "known_since")).alias("one"), F.max(F.struct("place", "known_in", "known_since")).alias("two")))

    def before(where: str) -> Column:
        return (F.col(where)["known_in"] != F.col("repo_name")) & (F.col(where)["known_since"] < F.col("event_time"))

    carried = F.coalesce(before("one") | before("two"), F.lit(False))
    return (introduced.join(known, ["actor_login", "matched_keyword"], "left").withColumn("is_carried", carried)
            .groupBy("matched_keyword")
            .agg(F.count(F.lit(1)).alias("repositories"), F.count_if("is_carried").alias("carried"),
                 F.count_distinct(F.when(F.col("is_carried"), F.col("actor_login"))).alias("carriers"))
            .withColumn("carried_share", F.col("carried") / F.col("repositories")))


def technology_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and pair of terms: the repositories that mentioned only the one the
    week before and only the other now, those that went the opposite way, and all
    that mentioned the first before.

    Both directions of a pair are counted in one group, so neither needs a join.
    """
    weekly = (message_mentions(spark, data_dir)
              .groupBy("repo_name", _week(utc_day("event_time")).alias("week_start"))
              .agg(F.collect_set("matched_keyword").alias("terms")))
    history = Window.partitionBy("repo_name").orderBy("week_start")
    steps = (weekly.withColumn("last_week", F.lag("week_start").over(history)).withColumn("last_terms", F.lag("terms").over(history))
             .where(F.col("last_week") == F.date_sub("week_start", 7)))
    pairs = (steps.select("week_start", F.explode(F.array_except("last_terms", "terms")).alias("left"),
                          F.array_except("terms", "last_terms").alias("new"))
             .select("week_start", "left", F.explode("new").alias("taken"))
             .groupBy("week_start", F.least("left", "taken").alias("a"), F.greatest("left", "taken").alias("b"))
             .agg(F.count_if(F.col("left") < F.col("taken")).alias("there"), F.count_if(F.col("left") > F.col("taken")).alias("back")))

    def way(source: str, target: str, n: str, reverse: str) -> Column:
        return F.struct(F.col(source).alias("from_term"), F.col(target).alias("to_term"),
                        F.col(n).alias("repositories"), F.col(reverse).alias("reverse_repositories"))

    switches = pairs.select("week_start", F.explode(F.array(way("a", "b", "there", "back"), way("b", "a", "back", "there"))).alias("s"))
    audience = (weekly.select(F.date_add("week_start", 7).alias("week_start"), F.explode("terms").alias("from_term"))
                .groupBy("week_start", "from_term").agg(F.count(F.lit(1)).alias("from_repositories")))
    return (switches.select("week_start", "s.*").where("repositories > 0").join(audience, ["week_start", "from_term"])
            .select("week_start", "from_term", "to_term", "repositories", "reverse_repositories", "from_repositories"))
