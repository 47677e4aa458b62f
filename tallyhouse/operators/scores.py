"""Operators for submitted scores: bottler group lookup, latest scores, restatements and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.operators.keyed import last_per_key, lookup_join

SERIES_KEYS = ("bottler", "channel", "kpi")

# Sort order for deduplication: the last submission per series and month is kept.
SUBMISSION_ORDER = ("received_at", "sheet_id", "score")


def resolve_bottler_groups(groups: DataFrame) -> DataFrame:
    """Return each bottler's ``bottler_group`` with the highest ``list_no``, and the number of groups listing it."""
    memberships = groups.select(
        "list_no",
        "bottler_group",
        F.explode(F.array_distinct("members")).alias("bottler"),
    )
    return (
        memberships.filter("bottler IS NOT NULL")
        .groupBy("bottler")
        .agg(
            F.max_by("bottler_group", "list_no").alias("bottler_group"),
            F.count("*").alias("n_groups"),
        )
    )


def add_bottler_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a ``bottler_group`` column, which is null for bottlers that are not in any group."""
    return lookup_join(df, resolve_bottler_groups(groups).drop("n_groups"), ["bottler"])


def compute_group_coverage(scores: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the group, group count and score count for every bottler in either input."""
    score_counts = scores.groupBy("bottler").agg(F.count("score").alias("n_scores"))
    return (
        resolve_bottler_groups(groups)
        .join(score_counts, "bottler", "full")
        .fillna(0, ["n_groups", "n_scores"])
    )


def scored(submissions: DataFrame) -> DataFrame:
    """Drop null scores, truncate ``score_month`` to the month and add it as a formatted ``date`` string."""
    month = F.col("score_month")
    return submissions.filter("score IS NOT NULL").withColumns(
        {"score_month": F.trunc(month, "month"), "date": format_month(month)}
    )


def get_latest_scores(submissions: DataFrame) -> DataFrame:
    """Return the latest submission with a non-null score for each series and month."""
    return last_per_key(scored(submissions), [*SERIES_KEYS, "date"], SUBMISSION_ORDER)


def find_restatements(submissions: DataFrame) -> DataFrame:
    """Return the first score, last score and sheet count for each series and month with differing scores."""
    submission = F.struct(*SUBMISSION_ORDER)
    monthly_stats = (
        scored(submissions)
        .groupBy(*SERIES_KEYS, "date")
        .agg(
            F.min(submission)["score"].alias("first_score"),
            F.max(submission)["score"].alias("last_score"),
            F.count_distinct("sheet_id").alias("n_sheets"),
            (F.min("score") < F.max("score")).alias("differs"),
        )
    )
    return monthly_stats.filter("differs").drop("differs")


def top_bottlers_per_group(scores: DataFrame, places: int) -> DataFrame:
    """Return the top bottlers by score per ``date`` and ``bottler_group``, ranked in ``place``; names break ties.

    Spark applies the limit on the rank within each task, so only ``places`` rows per group and task are shuffled.
    """
    rank_window = Window.partitionBy("date", "bottler_group").orderBy(
        F.desc("score"), "bottler"
    )
    return scores.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
