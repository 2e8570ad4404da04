"""Batch and streaming readers for Parquet and CSV (with header) inputs with a declared schema.

For every format, columns are renamed to the library's names and NaN is replaced with null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.numeric import nan_to_null
from panelcast.sources import files
from panelcast.sources.schemas import MISSING_TOKENS, Field, InputTable

EXTRA_PREFIX = "extra_"

# For each declared type, the stored types that the Parquet reader converts to it losslessly.
_READABLE_AS = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp": {"timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read the first of ``table.file_names`` found in ``data_dir``, either a file or a directory."""
    for name in table.file_names:
        if files.exists(spark, f"{data_dir}/{name}"):
            read_fn = read_csv if name.endswith(".csv") else read_parquet
            return read_fn(spark, f"{data_dir}/{name}", table)
    raise InputError(f"{data_dir} holds none of {', '.join(table.file_names)}")


def read_parquet(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read Parquet files after validating their column names and types."""
    _validate_parquet_schema(spark, path, table)
    return _conform_to_schema(
        spark.read.schema(table.parquet_schema).parquet(path), table
    )


def read_csv(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read trusted CSV files with a common header, matching columns by header name.

    Schema inference is disabled because clock strings look like times and some geohashes look
    like numbers. A non-numeric value in a numeric column fails the job; use ``sources.deliveries``
    to quarantine such lines instead. Integers may be written as decimals, such as ``3.0``.

    An open-ended table keeps its undeclared numeric columns, prefixed with ``EXTRA_PREFIX``. Its
    fields may contain line breaks, so each file is read by a single task.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "mode": "FAILFAST",
    }
    raw_df = spark.read.csv(path, multiLine=table.open_ended, **options)
    headers = [field.header for field in table.fields]
    _require_columns(path, raw_df.columns, headers)
    declared, extras = {
        field.column: _cast_text_field(field) for field in table.fields
    }, {}
    if table.open_ended:
        # No row may be dropped, so location and clock keys are kept verbatim, even when empty.
        key_fields = [
            field
            for field in table.fields
            if field.required and field.dtype == "string"
        ]
        declared |= {
            field.column: coalesce(field.header, lit("")) for field in key_fields
        }
        extras = _infer_numeric_columns(raw_df.drop(*headers))
    typed_df = raw_df.select(
        *(col.alias(name) for name, col in (declared | extras).items())
    )
    return _conform_to_schema(typed_df, table, *extras)


def get_extra_columns(rows: DataFrame) -> list[str]:
    """Return the names of the undeclared numeric columns kept from the input."""
    return [name for name in rows.columns if name.startswith(EXTRA_PREFIX)]


def read_stream(
    spark: SparkSession, data_dir: str, table: InputTable, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream, picking up new files as they arrive."""
    _validate_parquet_schema(spark, f"{data_dir}/{table.name}.parquet", table)
    reader = spark.readStream.schema(table.parquet_schema)
    # A file stream needs a directory or a glob; the braces form a glob that also matches one file.
    pattern = f"{data_dir}/{{{table.name}.parquet}}"
    return _conform_to_schema(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern), table
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of known size from local rows, such as scores or weights."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _validate_parquet_schema(spark: SparkSession, path: str, table: InputTable) -> None:
    stored_types = dict(spark.read.parquet(path).dtypes)
    _require_columns(path, list(stored_types), [field.column for field in table.fields])
    for field in table.fields:
        actual_type = stored_types[field.column]
        if actual_type != field.dtype and actual_type not in _READABLE_AS.get(
            field.dtype, ()
        ):
            raise InputError(
                f"{path}: column {field.column} is {actual_type}, not {field.dtype}"
            )


def _require_columns(
    path: str, available: Sequence[str], required: Sequence[str]
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{path} lacks the required columns {', '.join(missing)}")


def _cast_text_field(field: Field) -> Column:
    raw = F.col(field.header)
    cast_error = raise_error(concat(lit(f"{field.header} is no {field.dtype}: "), raw))
    cleaned = (
        regexp_replace(raw, r"\.0*$", "") if field.dtype in ("int", "bigint") else raw
    )
    return when(
        ~raw.isin(*MISSING_TOKENS), coalesce(cleaned.try_cast(field.dtype), cast_error)
    )


def _infer_numeric_columns(raw_df: DataFrame) -> dict[str, Column]:
    """Return the columns with only numeric or missing values, keyed by sanitized name."""
    if not raw_df.columns:
        return {}
    quoted_cols = (F.col(f"`{header.replace('`', '``')}`") for header in raw_df.columns)
    cleaned_cols = [when(~col.isin(*MISSING_TOKENS), col) for col in quoted_cols]
    failures_df = raw_df.agg(
        *(count(col) - count(col.try_cast("double")) for col in cleaned_cols)
    )
    numeric_cols = {}
    for header, col, n_failures in zip(
        raw_df.columns, cleaned_cols, failures_df.first(), strict=True
    ):
        name = EXTRA_PREFIX + re.sub("[^a-z0-9]", "_", header.lower())
        if name in numeric_cols:
            raise InputError(f"two further columns would both be called {name}")
        if not n_failures:
            numeric_cols[name] = nan_to_null(col.try_cast("double"))
    return numeric_cols


def _conform_to_schema(rows: DataFrame, table: InputTable, *extras: str) -> DataFrame:
    def conform_column(field: Field) -> Column:
        col = F.col(field.column)
        if field.dtype == "double":
            return nan_to_null(col).alias(field.name)
        # Spark removes a redundant alias in only some plan branches, which prevents shuffle reuse.
        return col if field.column == field.name else col.alias(field.name)

    return rows.select(*map(conform_column, table.fields), *extras)
