"""Derive feature columns by casting string fields, evaluating assignments in order and dropping temporary columns.

Derivation uses only row-level projections, so it needs no shuffle and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.functions.dates import to_day
from tallyhouse.functions.numbers import to_number, to_whole_number
from tallyhouse.functions.text import column, names_where

# In compact column specs, a prefix sets the type, and an underscore after it marks a temporary column.
TYPE_MARKERS = {"'": "string", "#": "bigint", "~": "number"}
TEMP_FIELD_MARKER = "_"


@dataclass(frozen=True)
class Field:
    """A string field and its target type: string, boolean, date, int, bigint, double, decimal(p,s) or number.

    In assignments, a ``number`` is a finite double. In the output, it is a variant typed per value: an integer if the
    source string has no decimal point or exponent and fits in 32 bits, and a double otherwise.
    """

    name: str
    data_type: str = "double"
    scratch: bool = False
    """Whether the field is temporary: available to assignments but dropped from the output."""

    def __post_init__(self) -> None:
        if not re.fullmatch(
            r"string|boolean|date|int|bigint|double|number|decimal\(\d+, ?\d+\)",
            self.data_type,
        ):
            raise ValueError(f"{self.name} has the unsupported type {self.data_type!r}")

    @classmethod
    def parse(cls, spec: str) -> Field:
        """Parse a compact field spec, such as ``price`` (double), ``'barcode`` (string) or ``#quantity`` (bigint).

        ``~quantity`` is a ``number``, which preserves integer values. ``_tax`` and ``'_user_id`` are temporary fields.
        """
        data_type = TYPE_MARKERS.get(spec[:1], "double")
        raw_name = spec if data_type == "double" else spec[1:]
        return cls(
            raw_name.removeprefix(TEMP_FIELD_MARKER),
            data_type,
            scratch=raw_name.startswith(TEMP_FIELD_MARKER),
        )

    def value(self) -> Column:
        """Cast the field to its target type, returning null for invalid values."""
        text = column(self.name)
        match self.data_type:
            case "string":
                return text
            case "boolean":
                return text.try_cast("boolean")
            case "date":
                return to_day(text)
            case "int" | "bigint":
                return to_whole_number(text, self.data_type)
            case "number":
                return F.when(
                    F.abs(text.try_cast("double")) < float("inf"), to_number(text)
                )
        return to_number(text, self.data_type)

    def as_written(self) -> Column:
        """Convert a ``number`` field to its output variant, preserving integer values."""
        int_value = to_whole_number(F.trim(column(self.name)), "int")
        return F.coalesce(int_value.cast("variant"), self.value().cast("variant"))

    def is_bad(self) -> Column:
        """Check whether the field is non-empty but cannot be cast to its target type."""
        return (column(self.name) != "") & self.value().isNull()


@dataclass(frozen=True)
class UserFunction:
    """A Python UDF that assignments can call by name.

    ``code`` takes scalar values, with None for null, and must be deterministic.
    """

    name: str
    code: Callable[..., Any]
    result_type: str

    def register(self, spark: SparkSession) -> None:
        """Register the function as an Arrow UDF, evaluated once per distinct argument tuple in each batch."""
        func = self.code
        result_type = DataType.fromDDL(self.result_type)
        arrow_type = to_arrow_type(result_type)

        def evaluate(*arrays):
            results = map(
                functools.cache(func), *(array.to_pylist() for array in arrays)
            )
            return pa.array(list(results), arrow_type)

        spark.udf.register(self.name, F.arrow_udf(evaluate, result_type))


@dataclass(frozen=True)
class DeriveSpec:
    """The fields of a source table and the assignments to evaluate on each row."""

    fields: Sequence[Field]
    assignments: Sequence[tuple[str, str]] = ()
    """Pairs of column name and Spark SQL expression. Each can reference earlier results and overwrite a field.

    A leading underscore marks a temporary column, which is referenced without the underscore.
    """
    functions: Sequence[UserFunction] = ()

    @classmethod
    def parse(
        cls,
        fields: Sequence[str],
        assignments: Sequence[tuple[str, str]] = (),
        functions: Sequence[UserFunction] = (),
    ) -> DeriveSpec:
        """Build a spec from fields in the compact format accepted by :meth:`Field.parse`."""
        return cls([Field.parse(field) for field in fields], assignments, functions)


def derive_columns(
    df: DataFrame, spec: DeriveSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply a spec to a DataFrame of strings. Values that fail to cast become null; ``keep`` columns pass through."""
    for function in spec.functions:
        function.register(df.sparkSession)
    assigned_cols = {
        raw_name.removeprefix(TEMP_FIELD_MARKER) for raw_name, _ in spec.assignments
    }
    number_fields = [
        field
        for field in spec.fields
        if field.data_type == "number" and field.name not in assigned_cols
    ]
    variant_fields = {
        f"_written_{index}": field for index, field in enumerate(number_fields)
    }
    df = df.select(
        *map(column, keep),
        *(field.value().alias(field.name) for field in spec.fields),
        *(field.as_written().alias(alias) for alias, field in variant_fields.items()),
    )
    temp_flags = {field.name: field.scratch for field in spec.fields}
    for raw_name, expression in spec.assignments:
        name = raw_name.removeprefix(TEMP_FIELD_MARKER)
        df = df.withColumn(name, F.expr(expression))
        temp_flags[name] = raw_name.startswith(TEMP_FIELD_MARKER) or temp_flags.get(
            name, False
        )
    df = df.withColumns(
        {field.name: F.col(alias) for alias, field in variant_fields.items()}
    )
    return df.drop(
        *variant_fields, *(name for name, is_temp in temp_flags.items() if is_temp)
    )


def unpack_numbers(df: DataFrame) -> DataFrame:
    """Cast variant ``number`` columns to double and add ``integer_fields``, listing those that held integers."""
    variant_cols = [name for name, data_type in df.dtypes if data_type == "variant"]
    int_fields = names_where(
        {name: F.schema_of_variant(column(name)) == "BIGINT" for name in variant_cols}
    )
    return df.withColumns(
        {name: column(name).cast("double") for name in variant_cols}
        | {"integer_fields": int_fields}
    )


def cast_with_errors(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the typed fields and ``bad_columns``, which lists the fields that failed to cast."""
    invalid_fields = names_where(
        {field.name: field.is_bad() for field in fields if field.data_type != "string"}
    )
    typed_cols = [field.value().alias(field.name) for field in fields]
    return df.select(
        *map(column, keep), *typed_cols, invalid_fields.alias("bad_columns")
    )


def count_type_errors(
    df: DataFrame, fields: Sequence[Field], by: Sequence[str] = ()
) -> DataFrame:
    """Count cast failures, grouped by the ``by`` columns, ``column_name`` and ``bad_value``."""
    fields_to_check = [
        field for field in fields if field.data_type != "string"
    ] or fields[:1]
    bad_values = [
        F.when(field.is_bad(), column(field.name)).alias(field.name)
        for field in fields_to_check
    ]
    errors_df = df.unpivot(
        [column(name) for name in by], bad_values, "column_name", "bad_value"
    )
    errors_df = errors_df.where("bad_value IS NOT NULL")
    return errors_df.groupBy(*map(column, by), "column_name", "bad_value").agg(
        F.count("*").alias("n_rows")
    )
