"""Update scores, period-over-period changes and reports as submissions arrive. Late data is always processed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import format_month
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.operators.periods import add_period_changes
from tallyhouse.operators.reports import TREE_KEY, ReportSpec, nest_items, report_items
from tallyhouse.operators.scores import (
    SERIES_KEYS,
    SUBMISSION_ORDER,
    scored,
    add_bottler_group,
)
from tallyhouse.operators.sheets import Sheets
from tallyhouse.plans.scorecard import SCORE_SHEET, STORE_KEY, in_category
from tallyhouse.sources.workbooks import decode_workbooks
from tallyhouse.streaming.runs import StreamRun
from tallyhouse.streaming.state import (
    Journal,
    UpsertTable,
    append_batch,
    create_empty_df,
)

# Subfolder of a stream's state folder that logs workbooks that are unreadable or missing the sheet.
UNUSABLE_FOLDER = "unusable"

_MONTH_KEY = (*SERIES_KEYS, "date")
_MONTH_KEY_SCHEMA = "bottler string, channel string, kpi string, date string"


class WorkbookScoreStream:
    """Maintains the latest score per series and month from a stream of ``(path, landed_at, content)`` workbooks."""

    _ORDER = ("landed_at", "path", "row_no", "col_no")

    def __init__(
        self, spark: SparkSession, folder: str, run: StreamRun, sheet: str = SCORE_SHEET
    ):
        schema = f"{_MONTH_KEY_SCHEMA}, score double, path string, landed_at timestamp_ntz, row_no int, col_no int"
        self.table = UpsertTable(
            folder, create_empty_df(spark, schema), _MONTH_KEY, run.buckets
        )
        self.run = run
        self.sheet = sheet

    def start(self, workbooks: DataFrame) -> StreamingQuery:
        """Start reading a stream of workbooks."""
        return self.run.each_batch(workbooks, self.apply)

    def apply(self, workbooks: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch's scores that are newer than the stored ones, and log its unusable files."""
        decoded = decode_workbooks(workbooks, self.sheet)
        append_batch(
            decoded.problems, f"{self.run.state_folder}/{UNUSABLE_FOLDER}", batch_id
        )
        scores = (
            Sheets(decoded.cells, "path")
            .scores()
            .withColumn("date", format_month(F.col("score_month")))
        )
        self.table.upsert(
            self.table.newer(
                scores.join(workbooks.select("path", "landed_at"), "path"), self._ORDER
            )
        )

    def read(self) -> DataFrame:
        """Return the current scores with their source workbook paths."""
        return self.table.read().select(*_MONTH_KEY, "score", "path")


class ScoreChangeStream:
    """Maintains scores and period changes per series, recomputing later months when an earlier month changes."""

    def __init__(self, spark: SparkSession, folder: str, run: StreamRun):
        schema = (
            f"{_MONTH_KEY_SCHEMA}, score decimal(9,2), score_pp decimal(10,2), score_lp decimal(10,2), "
            "score_month date, received_at timestamp_ntz, sheet_id bigint"
        )
        self.table = UpsertTable(
            folder, create_empty_df(spark, schema), SERIES_KEYS, run.buckets
        )
        self.run = run

    def start(self, submissions: DataFrame) -> StreamingQuery:
        """Start reading a stream of submitted scores."""
        return self.run.each_batch(submissions, self.apply)

    def apply(self, submissions: DataFrame, batch_id: int) -> None:
        """Recompute the affected series. Deduplicating to each month's latest submission makes replays idempotent."""
        incoming = scored(submissions).select(
            *_MONTH_KEY, "score_month", *SUBMISSION_ORDER
        )
        existing = self.table.read_keys(incoming).select(*incoming.columns)
        latest = last_per_key(existing.union(incoming), _MONTH_KEY, SUBMISSION_ORDER)
        self.table.upsert(
            add_period_changes(latest, SERIES_KEYS, "score_month", "score")
        )

    def read(self) -> DataFrame:
        """Return the current scores with their period-over-period changes."""
        return self.table.read().select(*_MONTH_KEY, "score", "score_pp", "score_lp")


class ReportStream:
    """Incrementally updates reports on submitted scores in a keyed store."""

    def __init__(
        self,
        folder: str,
        groups: DataFrame,
        specs: Sequence[ReportSpec],
        run: StreamRun,
    ):
        empty = create_empty_df(
            groups.sparkSession,
            "category string, report string, selector string, data string",
        )
        self.table = UpsertTable(folder, empty, STORE_KEY, run.buckets)
        self.groups = groups
        self.specs = specs
        self.run = run

    def start(self, submissions: DataFrame) -> StreamingQuery:
        """Start reading a stream of submitted scores."""
        return self.run.each_batch(submissions, self.apply)

    def apply(self, submissions: DataFrame, batch_id: int) -> None:
        """Write the micro-batch's report items to the journal and rebuild only the affected selectors from it."""
        items = report_items(
            add_bottler_group(scored(submissions), self.groups), self.specs
        )
        journal = Journal(
            f"{self.run.state_folder}/items", items, TREE_KEY, self.run.buckets
        )
        incoming, existing = journal.meet(items, batch_id)
        aggregations = F.sum("copies").alias("copies"), F.max("batch_id").alias(
            "batch_id"
        )
        existing_counts = existing.groupBy(*items.drop("copies").columns).agg(
            *aggregations
        )
        self.table.upsert(
            in_category(
                nest_items(journal.replace(existing_counts.unionByName(incoming)))
            )
        )

    def read(self) -> DataFrame:
        """Return the current reports."""
        return self.table.read()
