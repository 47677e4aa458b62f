"""CRUD and pagination queries for authors and their books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.records import paginate_children, nest_children, get_page
from tallyhouse.plans.edits import REJECTED_REQUESTS_TABLE, RecordStore
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.warehouse import Warehouse


def _create_record_store(spark: SparkSession, data_dir: str) -> RecordStore:
    warehouse = Warehouse.scratch(spark)
    return RecordStore(
        authors=warehouse.table(
            "records.authors", initial=read_table(spark, data_dir, "authors")
        ),
        books=warehouse.table(
            "records.books", initial=read_table(spark, data_dir, "books")
        ),
        rejected=warehouse.table(REJECTED_REQUESTS_TABLE),
    )


def author_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author with a book count and an array of their books ordered by list position."""
    authors = read_table(spark, data_dir, "authors")
    books = read_table(spark, data_dir, "books")
    nested_df = nest_children(
        authors,
        books,
        "author_id",
        ["list_pos", "book_id"],
        ["book_id", "title"],
        "books",
    )
    return nested_df.withColumn("book_count", F.size("books").cast("long"))


def author_book_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each author's books in list order, ten per page, with a total count. Scales to any number of books."""
    books = read_table(spark, data_dir, "books")
    pages = paginate_children(
        books, "author_id", ["list_pos", "book_id"], ["book_id", "title"], "books"
    )
    return pages.withColumnRenamed("total", "book_count")


def author_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors by name from offset 20, with the total count. The requested page size of 250 is capped."""
    page = get_page(
        read_table(spark, data_dir, "authors"),
        ["name", "author_id"],
        offset=20,
        size=250,
    )
    return page.withColumnRenamed("total", "author_count")


def create_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested authors, returning a new id or the violated name constraint for each request."""
    return _create_record_store(spark, data_dir).create_authors(
        read_table(spark, data_dir, "edit_requests")
    )


def create_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested books, returning a new id or the invalid fields for each request."""
    return _create_record_store(spark, data_dir).create_books(
        read_table(spark, data_dir, "edit_requests")
    )


def update_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply title updates and return all books. Unknown ids are reported, not inserted."""
    return _create_record_store(spark, data_dir).update_books(
        read_table(spark, data_dir, "edit_requests")
    )


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deletes, cascading from authors to their books, and return the remaining records."""
    store = _create_record_store(spark, data_dir)
    store.delete(read_table(spark, data_dir, "edit_requests"))
    authors = store.authors.read().selectExpr("'author'", "author_id", "NULL", "name")
    books = store.books.read().selectExpr("'book'", "book_id", "author_id", "title")
    return authors.union(books).toDF("resource", "record_id", "owner_id", "label")


def replay_author_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each author request as if the requests were processed sequentially."""
    return _create_record_store(spark, data_dir).replay_author_log(
        read_table(spark, data_dir, "edit_requests")
    )


def replay_book_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each book request as if processed sequentially, interleaved with author deletes."""
    return _create_record_store(spark, data_dir).replay_book_log(
        read_table(spark, data_dir, "edit_requests")
    )
