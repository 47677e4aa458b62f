"""Replay a log of edit requests, with the same outcomes as processing them sequentially by ``request_id``.

Each replay returns the request outcomes and the updated table. New records are assigned ids only after the whole
log is processed, so requests in the same log cannot reference them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.records import assign_ids
from tallyhouse.operators.unique_names import serve_in_order
from tallyhouse.scratch import materialize

_VERBS = ("create", "update", "delete")

_BOOK_STATUS_EXPR = """
    CASE WHEN verb = 'create' AND (has_owner IS NULL OR request_id > author_deleted_at) THEN 'no_author'
         WHEN verb != 'create' AND (found IS NULL OR request_id > gone_at) THEN 'not_found'
         WHEN verb != 'delete' AND (title IS NULL OR title = '') THEN 'nullable'
         ELSE verb || 'd' END"""


def filter_requests(requests: DataFrame, resource: str, *verbs: str) -> DataFrame:
    """Return the requests for ``resource`` whose verb is in ``verbs``."""
    return requests.filter((F.col("resource") == resource) & F.col("verb").isin(*verbs))


def replay_authors(
    authors: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``(request_id, verb, author_id, status)`` for each author request, and the updated authors table."""
    log = filter_requests(requests, "author", *_VERBS).selectExpr(
        "request_id", "verb", "author_id", "new_text AS name"
    )
    outcomes = serve_in_order(authors, log.distinct(), "author_id")

    retained = lookup_join(
        authors, outcomes.filter("status = 'deleted'"), ["author_id"], "left_anti"
    )
    created = _build_created_records(outcomes, authors, "author_id").select(
        "author_id", "name"
    )
    return outcomes.drop("name"), _apply_updates(
        retained, outcomes, "author_id", "name"
    ).unionByName(created)


def replay_books(
    books: DataFrame, authors: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``(request_id, verb, status)`` for each book request, and the updated books table.

    The status is created, updated or deleted on success, and no_author, not_found or nullable (missing title) on
    failure. A book exists until the first request that deletes it or its author, so outcomes are independent of
    each other and can be computed in a single pass.
    """
    owners = _add_deleted_at(authors.select("author_id"), requests, "author")
    book_lifetimes = lookup_join(
        _add_deleted_at(books, requests, "book"), owners, ["author_id"]
    )
    book_lifetimes = book_lifetimes.withColumn(
        "gone_at", F.least("book_deleted_at", "author_deleted_at")
    )

    log = filter_requests(requests, "book", *_VERBS)
    log = log.selectExpr(
        "request_id", "verb", "author_id", "book_id", "new_text AS title"
    ).distinct()
    log = lookup_join(log, owners.withColumn("has_owner", F.lit(True)), ["author_id"])
    log = lookup_join(
        log,
        book_lifetimes.selectExpr("book_id", "gone_at", "true AS found"),
        ["book_id"],
    )
    outcomes = materialize(log.withColumn("status", F.expr(_BOOK_STATUS_EXPR)))

    retained = _apply_updates(
        book_lifetimes.filter("gone_at IS NULL").select(*books.columns),
        outcomes,
        "book_id",
        "title",
    )
    created = _build_created_records(outcomes, books, "book_id").filter(
        "author_deleted_at IS NULL"
    )
    updated_books = retained.unionByName(
        created.select("book_id", "author_id", "title"), allowMissingColumns=True
    )
    return outcomes.select("request_id", "verb", "status"), updated_books


def _add_deleted_at(
    records: DataFrame, requests: DataFrame, resource: str
) -> DataFrame:
    """Add ``<resource>_deleted_at``: the id of the first delete request for each author or book, or null."""
    key = f"{resource}_id"
    deletions = filter_requests(requests, resource, "delete").groupBy(key)
    return lookup_join(
        records,
        deletions.agg(F.min("request_id").alias(f"{resource}_deleted_at")),
        [key],
    )


def _apply_updates(
    records: DataFrame, outcomes: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Set ``text_col`` to the value from each record's latest successful update, if any."""
    latest = (
        outcomes.filter("status = 'updated'")
        .groupBy(key)
        .agg(F.max_by(text_col, "request_id").alias("_latest"))
    )
    return (
        lookup_join(records, latest, [key])
        .withColumn(text_col, F.coalesce("_latest", text_col))
        .drop("_latest")
    )


def _build_created_records(
    outcomes: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the successful creates with sequential ids, starting after the maximum id in ``existing``."""
    return assign_ids(
        outcomes.filter("status = 'created'"), F.lit(True), "request_id", existing, key
    )
