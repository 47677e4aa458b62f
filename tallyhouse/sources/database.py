"""Parallel JDBC reads and writes for relational tables with VARCHAR columns and a primary key."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import run_concurrently

CONFIG_PREFIX = "spark.tallyhouse.database"

_MYSQL_FAMILY = ("jdbc:mysql:", "jdbc:mariadb:")
_PAD_SPACE_DATABASES = ("jdbc:derby:", *_MYSQL_FAMILY)

# Minimum number of batches that justifies opening a separate connection.
_MIN_RUN_LENGTH = 16

# Callback that applies one batch, given a connection, the staging table name and the batch number.
BatchStep = Callable[[Any, str, int], None]


@dataclass(frozen=True)
class Database:
    """The address of a database that every executor can reach, and how to log in."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    """Maximum number of concurrent connections per read or write."""

    @property
    def options(self) -> dict[str, str]:
        """The options for Spark's JDBC source."""
        jdbc_options = {"url": self.url, "user": self.user, "password": self.password}
        return {
            name: value for name, value in jdbc_options.items() if value is not None
        }

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.tallyhouse.database.url``, ``.user`` and ``.password``, if any."""
        url, user, password = (
            spark.conf.get(f"{CONFIG_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        )
        return cls(url, user, password) if url else None

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the :meth:`configured` database, falling back to an embedded in-memory Derby database.

        The fallback is visible only within Spark's own process, so it is limited to local mode.
        """
        if database := cls.configured(spark):
            return database
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {CONFIG_PREFIX}.url to a database that every executor can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:tallyhouse;create=true")

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Any]:
        """Open a driver-side JDBC connection for statements that transfer no rows to or from Spark."""
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(
                self.url, self.user, self.password
            )
        ) as connection:
            yield connection

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self.connect(spark) as connection:
            _execute(connection, *statements)


@contextmanager
def _transaction(connection: Any) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
    except BaseException:
        connection.rollback()
        raise
    connection.commit()


def _execute(connection: Any, *statements: str, bound: int | None = None) -> None:
    """Execute the statements in a single transaction, binding ``bound`` to every ``?`` placeholder."""
    with _transaction(connection):
        for statement in statements:
            with closing(connection.prepareStatement(statement)) as prepared:
                for param_index in range(statement.count("?")):
                    prepared.setLong(param_index + 1, bound)
                prepared.execute()


def _fetch_scalar(connection: Any, query: str) -> str | None:
    """Return the first column of the query's first row as a string, or None if there are no rows."""
    with _transaction(connection), closing(
        connection.prepareStatement(query)
    ) as prepared:
        result_set = prepared.executeQuery()
        return result_set.getString(1) if result_set.next() else None


@dataclass(frozen=True)
class KeyedTable:
    """A relational table with VARCHAR columns and a primary key. It may have been created externally."""

    database: Database
    name: str
    limits: Mapping[str, int]
    """Maximum length in characters, by column name."""
    keys: Sequence[str]
    batch_size: int = 1000
    collation: str | None = None
    """Key column collation for a new table. Use a binary one if the database default is case- or accent-insensitive."""

    def __post_init__(self) -> None:
        for name in (self.name, *self.limits, self.collation or "default"):
            if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
                raise ValueError(f"{name!r} is not a plain SQL name")

    def create(self, spark: SparkSession, padded_keys: bool = False) -> None:
        """Create the table if it does not exist, with only its columns and primary key.

        Some databases ignore trailing spaces when comparing keys. Set ``padded_keys`` if keys may have trailing spaces:
        on those databases, this adds generated key length columns to the primary key.
        """
        definitions, key_cols = self._column_definitions(self.limits), list(self.keys)
        if padded_keys and self.database.url.startswith(_PAD_SPACE_DATABASES):
            suffix = "" if self.database.url.startswith("jdbc:derby:") else " STORED"
            definitions += [
                f"{name}_length INTEGER GENERATED ALWAYS AS (LENGTH({name})){suffix}"
                for name in key_cols
            ]
            key_cols += [f"{name}_length" for name in key_cols]
        definitions.append(f"PRIMARY KEY ({', '.join(key_cols)})")
        with self.database.connect(spark) as connection:
            try:
                _execute(connection, f"SELECT 1 FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError:
                _execute(
                    connection, f"CREATE TABLE {self.name} ({', '.join(definitions)})"
                )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by primary key. ``df`` must not contain duplicate keys.

        Executors number the rows in key order and insert them into a staging table. The database then merges them in
        batches, one transaction per batch. Each row is therefore replaced atomically, task retries are idempotent, and
        an interrupted run can safely be repeated.
        """
        value_cols = [name for name in self.limits if name not in self.keys]
        # Encode nulls as flags, because Spark binds a null string as a CLOB, which some databases reject for VARCHAR.
        flags = {
            f"{name}_is_null": F.col(name).isNull().cast("long") for name in value_cols
        }
        definitions = [
            *self._column_definitions(self.limits),
            *(f"{name} BIGINT" for name in flags),
        ]
        with scratch_scope(df.sparkSession):
            batched_df, n_batches = self._in_batches(df.select(*self.limits))
            padded_keys_df = batched_df.filter(
                F.exists(F.array(*self.keys), lambda key: key.endswith(" "))
            )
            self.create(df.sparkSession, padded_keys=not padded_keys_df.isEmpty())
            self._apply(
                batched_df.withColumns(flags).fillna("", value_cols),
                definitions,
                n_batches,
                self._replace_batch,
            )

    def rekey(self, updates_df: DataFrame) -> None:
        """Update the last key column ``k`` of existing rows. ``updates_df`` holds their current keys and ``new_k``.

        New keys must be unique and unused. Only keys are staged, batched as in :meth:`upsert`. Rows are updated in
        place, so even after an interrupted run each row exists under either its old or its new key, never both.
        """
        new_key_col = f"new_{self.keys[-1]}"
        definitions = [
            *self._column_definitions(self.keys),
            f"{new_key_col} VARCHAR({self.limits[self.keys[-1]]})",
        ]
        with scratch_scope(updates_df.sparkSession):
            batched_df, n_batches = self._in_batches(
                updates_df.select(*self.keys, new_key_col)
            )
            self._apply(batched_df, definitions, n_batches, self._rekey_batch)

    def read(self, spark: SparkSession, **filters: str) -> DataFrame:
        """Read the rows that exactly match ``filters`` in parallel, range-partitioned on the last key column.

        Filters are pushed down, then rechecked byte for byte in Spark, as the database's collation may be less strict.
        """
        options = {**self.database.options, "fetchsize": str(self.batch_size)}
        df = spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=self._ranges(spark),
            properties=options,
        )
        for name, value in filters.items():
            # Push down a range predicate: with an equality, Spark would optimize away the byte comparison.
            df = df.filter(
                F.col(name).between(value, value)
                & (F.encode(name, "UTF-8") == value.encode())
            )
        return df.select(
            *(F.col(name).alias(name, metadata={}) for name in self.limits)
        )

    def _ranges(self, spark: SparkSession) -> list[str]:
        """Build predicates for roughly equal JDBC partitions. Each row matches exactly one, regardless of collation."""
        key = self.keys[-1]
        n_ranges = self.database.connections
        is_mysql = self.database.url.startswith(_MYSQL_FAMILY)
        offset_clause = (
            "LIMIT 1 OFFSET {}" if is_mysql else "OFFSET {} ROWS FETCH FIRST 1 ROW ONLY"
        )
        with self.database.connect(spark) as connection:
            n_rows = int(_fetch_scalar(connection, f"SELECT COUNT(*) FROM {self.name}"))
            query = f"SELECT {key} FROM {self.name} ORDER BY {key} {offset_clause}"
            boundaries = [
                _fetch_scalar(connection, query.format(n_rows * i // n_ranges))
                for i in range(1, n_ranges)
            ]
        # Dialects differ on backslashes and NUL in literals. Any string is a valid boundary, so truncate before them.
        literals = (
            re.split(r"[\\\0]", boundary or "")[0].replace("'", "''")
            for boundary in boundaries
        )
        clauses = [*(f"{key} < '{literal}'" for literal in literals), "1 = 1"]
        return [
            " AND ".join([clause, *(f"NOT ({prev})" for prev in clauses[:i])])
            for i, clause in enumerate(clauses)
        ]

    def _column_definitions(self, names: Iterable[str]) -> list[str]:
        key_modifiers = (
            f" COLLATE {self.collation} NOT NULL" if self.collation else " NOT NULL"
        )
        return [
            f"{name} VARCHAR({self.limits[name]}){key_modifiers * (name in self.keys)}"
            for name in names
        ]

    def _in_batches(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return ``df`` with a ``batch_no`` column assigned in key order, and the number of batches."""
        numbered_df, n_rows = add_row_numbers(df, self.keys, "batch_no")
        batch_no = F.expr(f"(batch_no - 1) DIV {self.batch_size}")
        return numbered_df.withColumn("batch_no", batch_no), math.ceil(
            n_rows / self.batch_size
        )

    def _apply(
        self,
        batched_df: DataFrame,
        definitions: Sequence[str],
        n_batches: int,
        batch_fn: BatchStep,
    ) -> None:
        """Load the rows into a staging table with the given columns, run ``batch_fn`` per batch and drop the table."""
        spark = batched_df.sparkSession
        staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
        with self.database.connect(spark) as connection:
            _execute(
                connection,
                f"CREATE TABLE {staging} ({', '.join(definitions)}, batch_no BIGINT)",
            )
            try:
                self._insert(batched_df, staging)
                index = f"{staging.rpartition('.')[2]}_batch ON {staging} (batch_no, {', '.join(self.keys)})"
                _execute(connection, f"CREATE INDEX {index}")
                self._apply_batches(spark, staging, range(n_batches), batch_fn)
            finally:
                _execute(connection, f"DROP TABLE {staging}")

    def _insert(self, df: DataFrame, staging: str) -> None:
        write_options = {
            "batchsize": self.batch_size,
            "numPartitions": self.database.connections,
        }
        df.write.save(
            format="jdbc",
            mode="append",
            dbtable=staging,
            **write_options,
            **self.database.options,
        )

    def _apply_batches(
        self,
        spark: SparkSession,
        staging: str,
        batches: Sequence[int],
        batch_fn: BatchStep,
    ) -> None:
        """Apply batches concurrently, one contiguous chunk per connection, so that each works on its own key range.

        Range locks can still cause a deadlock. After a database error, the remaining batches are retried serially on a
        single connection, where any non-transient error is raised again.
        """
        completed = set()

        def apply_chunk(chunk: Sequence[int]) -> None:
            with self.database.connect(spark) as connection:
                for batch_no in chunk:
                    batch_fn(connection, staging, batch_no)
                    completed.add(batch_no)

        chunk_size = max(
            _MIN_RUN_LENGTH, math.ceil(len(batches) / self.database.connections)
        )
        chunks = [
            batches[start : start + chunk_size]
            for start in range(0, len(batches), chunk_size)
        ]
        try:
            run_concurrently(
                spark, apply_chunk, chunks, at_once=self.database.connections
            )
        except Py4JJavaError:
            apply_chunk([batch_no for batch_no in batches if batch_no not in completed])

    def _batch_clauses(self, staging: str) -> tuple[str, str, str]:
        """Return a batch's FROM/WHERE clause, its key-correlated form, and a predicate for matching target rows.

        The SQL is parameterized by batch number, so the database plans it once. Each batch covers a contiguous key
        range, and filtering on that range limits the index scan.
        """
        batch = f"FROM {staging} s WHERE s.batch_no = ?"
        in_range = (
            f"{key} BETWEEN (SELECT MIN({key}) {batch}) AND (SELECT MAX({key}) {batch})"
            for key in self.keys
        )
        same_key = (
            f"s.{key} = {self.name}.{key} AND LENGTH(s.{key}) = LENGTH({self.name}.{key})"
            for key in self.keys
        )
        match_clause = " AND ".join([batch, *same_key])
        return (
            batch,
            match_clause,
            " AND ".join([*in_range, f"EXISTS (SELECT 1 {match_clause})"]),
        )

    def _replace_batch(self, connection: Any, staging: str, batch_no: int) -> None:
        batch, _, is_matched = self._batch_clauses(staging)
        columns = ", ".join(self.limits)
        exprs = [
            (
                f"{name}, LENGTH({name}) AS {name}_length"
                if name in self.keys
                else f"CASE WHEN {name}_is_null = 0 THEN {name} END AS {name}"
            )
            for name in self.limits
        ]
        _execute(
            connection,
            f"DELETE FROM {self.name} WHERE {is_matched}",
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM (SELECT DISTINCT {', '.join(exprs)} {batch}) d",
            bound=batch_no,
        )

    def _rekey_batch(self, connection: Any, staging: str, batch_no: int) -> None:
        _, match_clause, is_matched = self._batch_clauses(staging)
        set_clause = (
            f"{self.keys[-1]} = (SELECT MIN(s.new_{self.keys[-1]}) {match_clause})"
        )
        _execute(
            connection,
            f"UPDATE {self.name} SET {set_clause} WHERE {is_matched}",
            bound=batch_no,
        )
