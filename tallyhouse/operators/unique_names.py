"""Replay a log of creates, renames and deletes under a unique name constraint, with serial semantics.

A name's availability depends on earlier outcomes: its owner may have been renamed, provided the new name was itself
available. To avoid scanning the log in one task, all claims (requests for a name) are first assumed to succeed and
then re-evaluated in parallel until they reach a fixed point. Each outcome depends only on earlier requests, so this
converges to exactly the serial result, in as many iterations as the longest dependency chain of changed outcomes.
Claims on fully resolved names leave the working set after each iteration, so later ones process mostly those chains.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import lookup_join, semi_join
from tallyhouse.operators.numbering import add_row_numbers, running_max
from tallyhouse.operators.records import flag_existing_keys
from tallyhouse.scratch import (
    keeping_only_the_result,
    materialize,
    materialize_and_measure,
)


@keeping_only_the_result
def serve_in_order(stored: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Return each ``(request_id, verb, <key>, name)`` with its ``status`` against the stored ``(<key>, name)`` rows.

    The status is created, updated or deleted on success, and not_found, nullable (missing name) or unique (duplicate
    name) on failure. Requests cannot reference records created in the same log.
    """
    requests, n_requests = add_row_numbers(requests, ["request_id"], "turn")
    deletions = (
        requests.filter("verb = 'delete'")
        .groupBy(key)
        .agg(F.min("turn").alias("deleted_at"))
    )
    validated = materialize(_screen(stored, requests, deletions, key))

    claims = validated.filter("status IS NULL").drop("status")
    existing_owners = lookup_join(
        semi_join(stored.select(key, "name"), claims, ["name"]), deletions, [key]
    )
    claims = claims.unionByName(
        existing_owners.withColumn("turn", F.lit(0)), allowMissingColumns=True
    )
    claims = claims.withColumn("granted", F.lit(True))
    block_size = math.isqrt(n_requests) + 1
    resolved_dfs = []
    while True:
        evaluated = _judge(claims, key, never=n_requests + 1, block_size=block_size)
        evaluated, metrics = materialize_and_measure(
            evaluated, overturned=F.count_if("overturned")
        )
        if not metrics["overturned"]:
            break
        claims, resolved = _split_pending_and_resolved(evaluated, key, block_size)
        resolved_dfs.append(resolved)

    outcomes = reduce(DataFrame.unionByName, resolved_dfs, evaluated).filter("turn > 0")
    outcomes = outcomes.withColumn(
        "status", F.expr("if(granted, verb || 'd', 'unique')")
    )
    columns = ["request_id", "verb", key, "name", "status"]
    return (
        validated.filter("status IS NOT NULL")
        .select(*columns)
        .union(outcomes.select(*columns))
    )


def _screen(
    stored: DataFrame, requests: DataFrame, deletions: DataFrame, key: str
) -> DataFrame:
    """Set ``status`` for requests that need no uniqueness check, leaving it null for the rest."""
    keyed_requests = requests.withColumn(
        key, F.when(F.col("verb") != "create", F.col(key))
    )
    keyed_requests = lookup_join(
        flag_existing_keys(keyed_requests, stored, key, "known"),
        deletions.dropna(),
        [key],
    )
    status = F.expr("""
        CASE WHEN verb != 'create' AND (NOT known OR turn > deleted_at) THEN 'not_found'
             WHEN verb = 'delete' THEN 'deleted'
             WHEN name IS NULL OR name = '' THEN 'nullable' END""")
    return keyed_requests.withColumn("status", status).drop("known")


def _judge(claims: DataFrame, key: str, never: int, block_size: int) -> DataFrame:
    """Re-evaluate each claim against the others' current ``granted`` values. Stored names are claims at ``turn`` 0."""
    turn, granted = F.col("turn"), F.col("granted")
    # A new record has no id yet, so its sequence number (``turn``) identifies it as an owner.
    with_owner = claims.withColumn(
        "owner",
        F.struct(F.col(key), F.when(F.col(key).isNull(), turn).alias("created_at")),
    )

    # An ownership interval ends at the owner's next granted claim or deletion.
    with_next_claim = running_max(
        with_owner, "owner", -turn, F.when(granted, -turn), "minus_next", block_size
    )
    ownership = F.expr(
        f"if(granted, struct(least(-minus_next, deleted_at, {never}L) AS until, owner), NULL)"
    )

    # A claim fails if the latest-ending prior interval for its name is still active and has a different owner.
    with_prior_owner = running_max(
        with_next_claim, "name", turn, ownership, "rival", block_size
    )
    is_available = F.expr(
        "NOT coalesce(rival.until > turn AND rival.owner != owner, false)"
    )
    evaluated = with_prior_owner.withColumns(
        {"overturned": is_available != granted, "granted": is_available}
    )
    return evaluated.drop("owner", "minus_next", "rival")


def _split_pending_and_resolved(
    evaluated: DataFrame, key: str, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split claims into those that need another iteration and those whose outcome is final.

    A name is resolved if it has one claim, or if none of its claims changed outcome or has a later claim by its owner.
    A resolved claim's only remaining effect is to end its owner's earlier intervals, recorded in their ``deleted_at``.
    """
    last_turns = (
        evaluated.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("turn").alias("last_turn"))
    )
    is_open = F.expr(
        "count(*) > 1 AND any(overturned OR (turn < last_turn) <=> true) AS is_open"
    )
    flagged = lookup_join(
        evaluated,
        materialize(
            lookup_join(evaluated, last_turns, [key]).groupBy("name").agg(is_open)
        ),
        ["name"],
    )
    negated_end = F.expr(
        f"if(granted AND NOT is_open AND {key} IS NOT NULL, -turn, NULL)"
    )
    with_end = running_max(
        flagged, key, -F.col("turn"), negated_end, "minus_end", block_size
    )
    with_end = materialize(
        with_end.withColumn("deleted_at", F.expr("least(deleted_at, -minus_end)")).drop(
            "minus_end"
        )
    )
    return with_end.filter("is_open").drop("is_open"), with_end.filter(
        "NOT is_open"
    ).drop("is_open")
