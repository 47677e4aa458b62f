"""Update the books table from a stream of edit requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.edit_log import filter_requests
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.streaming.runs import StreamRun
from tallyhouse.streaming.state import DELETED_COLUMN, UpsertTable


class BookEditStream:
    """Applies title updates and deletes to books. Author deletes cascade to their books.

    Each book stores the ID of the request that set its title, so retried or late requests cannot overwrite a newer one.
    Deleted authors are stored separately and their books filtered out on read, avoiding a full table scan per batch.
    """

    def __init__(self, folder: str, books: DataFrame, run: StreamRun):
        initial_books = books.withColumn("titled_by", F.lit(None).cast("long"))
        self.table = UpsertTable(folder, initial_books, ["book_id"], run.buckets)
        empty_authors = books.select("author_id").limit(0)
        self.gone_authors = UpsertTable(
            f"{folder}/gone_authors", empty_authors, ["author_id"], run.buckets
        )
        self.run = run

    def start(self, requests: DataFrame) -> StreamingQuery:
        """Start applying a stream of requests."""
        return self.run.each_batch(requests, self.apply)

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, writing only the changed books."""
        edits = (
            filter_requests(requests, "book", "update", "delete")
            .groupBy("book_id")
            .agg(
                F.expr("any(verb = 'delete') AS is_gone"),
                F.expr(
                    "max(struct(request_id, new_text)) FILTER (WHERE verb = 'update' AND new_text != '') AS edit"
                ),
            )
        )
        self.gone_authors.upsert(
            filter_requests(requests, "author", "delete")
            .select("author_id")
            .dropna()
            .distinct()
        )
        edits = materialize(edits)
        books = lookup_join(
            self.table.read_keys(edits), edits, ["book_id"]
        ).withColumnRenamed("is_gone", DELETED_COLUMN)
        changed = books.filter(
            f"{DELETED_COLUMN} OR edit.request_id > titled_by OR (edit IS NOT NULL AND titled_by IS NULL)"
        )
        self.table.upsert(
            changed.withColumns(
                {"title": F.col("edit.new_text"), "titled_by": F.col("edit.request_id")}
            )
        )

    def read(self) -> DataFrame:
        """Return the current books, excluding those by deleted authors."""
        return lookup_join(
            self.table.read().drop("titled_by"),
            self.gone_authors.read(),
            ["author_id"],
            "left_anti",
        )
