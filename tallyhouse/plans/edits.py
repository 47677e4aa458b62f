"""Apply edit requests to the authors and books tables in bulk.

A request is ``(request_id, resource, verb, author_id, book_id, new_text)``, and a retry is an exact duplicate row.
Author names must be non-empty and unique. Books need a title and an existing author; author deletes cascade to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_null_or_empty, names_where
from tallyhouse.operators.edit_log import replay_authors, replay_books, filter_requests
from tallyhouse.operators.keyed import lookup_join, anti_join
from tallyhouse.operators.records import (
    assign_ids,
    flag_existing_keys,
    flag_duplicate_keys,
)
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import VersionedTable

REJECTED_REQUESTS_TABLE = "rejects.edit_requests"


@dataclass(frozen=True)
class RecordStore:
    """The authors and books tables, plus a ``(request_id, errors)`` table of the latest operation's rejects."""

    authors: VersionedTable
    books: VersionedTable
    rejected: VersionedTable
    run_id: str | None = None
    """Idempotency key for one operation, such as a scheduler run id, that makes it safe to retry.

    A retry reads the same table versions as the first attempt, so it does not insert duplicates.
    """

    def create_authors(self, requests: DataFrame) -> DataFrame:
        """Insert the requested authors. Returns each request's ``name`` and either its ``error`` or its new id."""
        authors = self._read(self.authors)
        inserts = (
            filter_requests(requests, "author", "create")
            .selectExpr("request_id", "new_text AS name")
            .distinct()
        )
        error = F.when(is_null_or_empty(F.col("name")), "nullable").when(
            F.col("taken"), "unique"
        )
        validated = flag_duplicate_keys(inserts, authors, "name", "request_id", "taken")
        validated = validated.select(
            "request_id", "name", error.isNull().alias("accepted"), error.alias("error")
        )
        outcomes = assign_ids(
            validated, F.col("accepted"), "request_id", authors, "author_id"
        )

        self.rejected.publish(
            outcomes.filter("NOT accepted").selectExpr(
                "request_id", "array(error) AS errors"
            )
        )
        self._publish(
            self.authors,
            authors.unionByName(
                outcomes.filter("accepted").select("author_id", "name")
            ),
        )
        return outcomes

    def create_books(self, requests: DataFrame) -> DataFrame:
        """Insert the requested books. Returns each request with its invalid fields in ``errors``, or its new id.

        New books have no list position, so they sort last in their author's list, in request order.
        """
        books = self._read(self.books)
        inserts = filter_requests(requests, "book", "create").selectExpr(
            "request_id", "author_id", "new_text AS title"
        )
        errors = names_where(
            {"author": ~F.col("has_owner"), "title": is_null_or_empty(F.col("title"))}
        )
        validated = flag_existing_keys(
            inserts.distinct(), self._read(self.authors), "author_id", "has_owner"
        )
        validated = (
            validated.withColumn("errors", errors)
            .withColumn("error_count", F.size("errors"))
            .drop("has_owner")
        )
        outcomes = assign_ids(
            validated, F.col("error_count") == 0, "request_id", books, "book_id"
        )

        self.rejected.publish(
            outcomes.filter("error_count > 0").select("request_id", "errors")
        )
        accepted = outcomes.filter("error_count = 0").select(
            "book_id", "author_id", "title"
        )
        self._publish(self.books, books.unionByName(accepted, allowMissingColumns=True))
        return outcomes

    def update_books(self, requests: DataFrame) -> DataFrame:
        """Apply the latest valid title update to each existing book. Returns all books with valid request counts."""
        books = self._read(self.books)
        updates = (
            filter_requests(requests, "book", "update")
            .select("request_id", "book_id", "new_text")
            .distinct()
        )
        error = F.when(~F.col("found"), "not_found").when(
            is_null_or_empty(F.col("new_text")), "invalid"
        )
        validated = flag_existing_keys(updates, books, "book_id", "found").withColumn(
            "error", error
        )
        self.rejected.publish(
            validated.filter("error IS NOT NULL").selectExpr(
                "request_id", "array(error) AS errors"
            )
        )

        changes = updates.filter("new_text != ''").groupBy("book_id")
        changes = changes.agg(
            F.max_by("new_text", "request_id").alias("new_title"),
            F.count("*").alias("n_updates"),
        )
        updated = lookup_join(books, changes, ["book_id"]).withColumn(
            "title", F.coalesce("new_title", "title")
        )
        published = self._publish(self.books, updated.select(*books.columns))
        return lookup_join(published, changes.drop("new_title"), ["book_id"]).fillna(
            0, ["n_updates"]
        )

    def delete(self, requests: DataFrame) -> None:
        """Delete the requested authors and books, cascading author deletes to their books.

        Books are published first. If the run fails between the writes, the authors still exist and a rerun completes
        the delete; the reverse order would leave their books permanently orphaned.
        """
        authors = self._read(self.authors)
        books = self._read(self.books)
        author_deletes = flag_existing_keys(
            filter_requests(requests, "author", "delete"), authors, "author_id", "found"
        )
        book_deletes = flag_existing_keys(
            filter_requests(requests, "book", "delete"), books, "book_id", "found"
        )
        with scratch_scope(requests.sparkSession):
            validated = materialize(
                author_deletes.union(book_deletes).drop("verb", "new_text")
            )
            unmatched = validated.filter("NOT found").select("request_id").distinct()
            self.rejected.publish(
                unmatched.selectExpr("request_id", "array('not_found') AS errors")
            )

            deleted_authors = validated.filter("found AND resource = 'author'")
            remaining_books = anti_join(books, deleted_authors, ["author_id"])
            self._publish(
                self.books,
                anti_join(
                    remaining_books, validated.filter("resource = 'book'"), ["book_id"]
                ),
            )
            self._publish(
                self.authors, anti_join(authors, deleted_authors, ["author_id"])
            )

    def replay_log(self, requests: DataFrame) -> DataFrame:
        """Replay all requests with serial semantics. Returns each request's ``verb``, ``status`` and ``resource``."""
        book_outcomes = self.replay_book_log(requests).withColumn(
            "resource", F.lit("book")
        )
        author_outcomes, authors = replay_authors(self._read(self.authors), requests)
        self._publish(self.authors, authors)
        return book_outcomes.unionByName(
            author_outcomes.drop("author_id").withColumn("resource", F.lit("author"))
        )

    def replay_book_log(self, requests: DataFrame) -> DataFrame:
        """Replay a log against the books table, cascading author deletes. Returns each book request's ``status``."""
        outcomes, books = replay_books(
            self._read(self.books), self._read(self.authors), requests
        )
        self._publish(self.books, books)
        return outcomes

    def replay_author_log(self, requests: DataFrame) -> DataFrame:
        """Replay only a log's author requests, with serial semantics. Returns each request's ``status``."""
        outcomes, authors = replay_authors(self._read(self.authors), requests)
        deleted_authors = outcomes.filter("status = 'deleted'")
        self._publish(
            self.books,
            lookup_join(
                self._read(self.books), deleted_authors, ["author_id"], "left_anti"
            ),
        )
        self._publish(self.authors, authors)
        return outcomes.drop("author_id")

    def _read(self, table: VersionedTable) -> DataFrame:
        return (
            table.read()
            if self.run_id is None
            else table.read_before("run_id", self.run_id)
        )

    def _publish(self, table: VersionedTable, df: DataFrame) -> DataFrame:
        return table.publish(df, run_id=self.run_id)
