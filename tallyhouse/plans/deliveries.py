"""Load a single folder of files, or incrementally load a feed's unprocessed numbered deliveries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.loads import LoadResult, LoadStrategy, LoadRefused
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.landing import DELIVERY_PREFIX, land_files
from tallyhouse.sources.partitions import Partition
from tallyhouse.sources.staged import Delivery
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryOutcome:
    """The load status and counts for one delivery."""

    load_no: int | None
    status: Literal["loaded", "refused"]
    reason: str | None
    n_files: int
    n_records: int
    table_rows: int | None


def load_folder(
    warehouse: Warehouse, strategy: LoadStrategy, folder: str | None = None
) -> DeliveryOutcome:
    """Load all files under ``folder`` (default: the staging folder) as one delivery. May raise LoadRefused."""
    delivery = strategy.check(
        warehouse.spark, folder or strategy.staging_folder(warehouse)
    )
    (result,) = _apply(warehouse, strategy, [delivery])
    if result.refusal:
        raise LoadRefused(result.refusal)
    return DeliveryOutcome(
        None, "loaded", None, delivery.n_files, result.n_records, None
    )


def load_deliveries(
    warehouse: Warehouse,
    strategy: LoadStrategy,
    feed_folder: str | None = None,
    count_rows: bool = False,
    after_load: Callable[[Sequence[Partition]], None] | None = None,
) -> list[DeliveryOutcome]:
    """Apply the deliveries in ``feed_folder/load_<n>`` in order, continuing past rejected ones.

    Each outcome is checkpointed alongside the table, and checkpointed deliveries are skipped. An interrupted run can
    therefore be restarted, and later runs load only new deliveries; a corrected delivery needs a new load number.
    ``after_load`` is called with the partitions that an accepted delivery overwrote, before it is checkpointed. With
    ``count_rows``, outcomes also include the table's row count.
    """
    spark, feed_folder = warehouse.spark, feed_folder or strategy.staging_folder(
        warehouse
    )
    checkpoint_folder = Folder(spark, f"{warehouse.folder(strategy.table)}/_deliveries")
    folder_names = Folder(spark, feed_folder).numbered(DELIVERY_PREFIX)

    def validate(load_no: int) -> Delivery:
        return replace(
            strategy.check(spark, f"{feed_folder}/{folder_names[load_no]}"),
            load_no=load_no,
        )

    processed = set(checkpoint_folder.names())
    pending = run_concurrently(
        spark,
        validate,
        [load_no for load_no, name in folder_names.items() if name not in processed],
    )
    outcomes = (
        _read_previous_outcomes(spark, checkpoint_folder)
        if len(pending) < len(folder_names)
        else {}
    )
    warehouse.attach(strategy.table)
    for batch in strategy.batches(pending):
        results = _apply(warehouse, strategy, batch)
        row_counts = (
            _row_counts_after_deliveries(warehouse, strategy.table, results)
            if count_rows
            else [None] * len(batch)
        )
        for delivery, result, row_count in zip(batch, results, row_counts):
            if result.refusal:
                log.warning(
                    "delivery %s for %s was refused: %s",
                    delivery.load_no,
                    strategy.table,
                    result.refusal,
                )
            elif after_load:
                after_load(result.partitions)
            status = "refused" if result.refusal else "loaded"
            n_records = delivery.count_records() if result.refusal else result.n_records
            outcome = DeliveryOutcome(
                delivery.load_no,
                status,
                result.refusal,
                delivery.n_files,
                n_records,
                row_count,
            )
            checkpoint_folder.write_note(
                folder_names[delivery.load_no], asdict(outcome)
            )
            outcomes[delivery.load_no] = outcome
    return [outcomes[load_no] for load_no in folder_names]


def _apply(
    warehouse: Warehouse, strategy: LoadStrategy, batch: Sequence[Delivery]
) -> list[LoadResult]:
    """Write quarantined records to the quarantine table, then load the remaining records."""
    quarantined_dfs = [
        delivery.set_aside.select(
            "path", "line", F.lit(delivery.load_no).cast("long").alias("load_no")
        )
        for delivery in batch
        if delivery.set_aside is not None
    ]
    if quarantined_dfs:
        quarantine_table = warehouse.partitioned_table(
            strategy.set_aside_table, ["load_no"]
        )
        if n_records := quarantine_table.replace_partitions(
            reduce(DataFrame.union, quarantined_dfs)
        )[1]:
            log.warning(
                "%s records for %s were set aside in %s",
                n_records,
                strategy.table,
                strategy.set_aside_table,
            )
    return strategy.apply(warehouse, batch)


def _read_previous_outcomes(
    spark: SparkSession, checkpoint_folder: Folder
) -> dict[int, DeliveryOutcome]:
    """Read all checkpointed outcomes in one job, ignoring ``.draft`` files left by interrupted runs."""
    schema = "load_no long, status string, reason string, n_files long, n_records long, table_rows long"
    checkpoints = spark.read.json(checkpoint_folder.path, schema).filter(
        "NOT endswith(_metadata.file_name, '.draft')"
    )
    return {
        row.load_no: DeliveryOutcome(**row.asDict()) for row in checkpoints.collect()
    }


def _row_counts_after_deliveries(
    warehouse: Warehouse, table: str, results: Sequence[LoadResult]
) -> list[int]:
    """Return the table's row count after each delivery in the batch that was just written."""
    n_rows = warehouse.read(table).count() if warehouse.has_table(table) else 0
    return [
        n_rows - sum(result.n_new_keys for result in results[i + 1 :])
        for i in range(len(results))
    ]


def land_deliveries(files: DataFrame, staging_folder: str) -> None:
    """Write ``(path, feed, load_no, landed_at, body)`` rows as files at ``staging_folder/<feed>/load_<n>/<path>``."""
    path = F.format_string(f"%s/{DELIVERY_PREFIX}%d/%s", "feed", "load_no", "path")
    land_files(files.withColumn("path", path), staging_folder, content="body")
