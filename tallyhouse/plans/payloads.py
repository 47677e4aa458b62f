"""Parse the JSON payloads that describe a scheduled job's data.

A payload maps each source table under ``data_sources`` to three lists of items of the form
``{"data_item": <column>, "data_type": <type>}``: ``column_items`` declares the full schema in column order,
``driven_items`` lists the job's input (driving) columns, and ``target_items`` lists its target columns.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from tallyhouse.operators.derive import Field


@dataclass(frozen=True)
class DataSource:
    """A source table declared in a payload."""

    columns: tuple[Field, ...]
    driving: tuple[Field, ...]
    targets: tuple[Field, ...]

    @property
    def driving_numbers(self) -> list[str]:
        """The names of the numeric driving columns."""
        return [
            field.name
            for field in self.driving
            if field.data_type not in ("string", "boolean", "date")
        ]


def parse_payload(payload: str) -> dict[str, DataSource]:
    """Return the payload's sources by table name. Driving and target items must be among the declared columns."""
    sources = {}
    for table, source_config in json.loads(payload)["data_sources"].items():
        columns, driving, targets = (
            tuple(
                Field(item["data_item"], item["data_type"])
                for item in source_config.get(section, ())
            )
            for section in ("column_items", "driven_items", "target_items")
        )
        undeclared = [
            field.name for field in (*driving, *targets) if field not in columns
        ]
        if undeclared:
            raise ValueError(f"{table} has no columns {undeclared} of the stated types")
        sources[table] = DataSource(columns, driving, targets)
    return sources
