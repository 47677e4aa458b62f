"""The nightly refresh: load new deliveries for all feeds concurrently and record the outcomes in an audit table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.plans.deliveries import load_deliveries
from tallyhouse.plans.loads import LoadStrategy
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

AUDIT_TABLE = "audit.deliveries"

_AUDIT_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "load_no": pa.int32(),
        "status": pa.string(),
        "reason": pa.string(),
        "n_files": pa.int64(),
        "n_records": pa.int64(),
        "table_rows": pa.int64(),
    }
)


def refresh_warehouse(
    warehouse: Warehouse,
    feeds: Mapping[str, LoadStrategy],
    staging_folder: str,
    count_rows: bool = True,
) -> DataFrame:
    """Load the deliveries in ``staging_folder/<feed>/load_<n>`` and return one audit row per delivery.

    Feeds are independent: a rejection or failure in one does not block the others. The audit rows are published to
    ``audit.deliveries`` only after all feeds finish, so a new version of that table marks the run as complete.
    ``count_rows=False`` omits table row counts, which for text tables require a scan after each delivery.
    """

    def load_feed(feed: str) -> list[dict]:
        outcomes = load_deliveries(
            warehouse, feeds[feed], f"{staging_folder}/{feed}", count_rows
        )
        return [{"feed": feed, **asdict(outcome)} for outcome in outcomes]

    audit_rows = [
        row
        for feed_rows in run_concurrently(warehouse.spark, load_feed, feeds)
        for row in feed_rows
    ]
    audit_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(audit_rows, _AUDIT_SCHEMA)
    )
    return warehouse.table(AUDIT_TABLE).publish(audit_df, done=list(feeds))
