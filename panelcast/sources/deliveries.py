"""Parse delivered CSV files (one file per row) into typed tables and quarantine invalid lines.

Every non-empty line after the header gets the first ``status`` that applies:

- ``field_count``: the number of fields differs from the header;
- ``bad_number``: a numeric field cannot be parsed;
- ``missing_field``: a required value is missing;
- ``bad_clock``: the clock is not a valid time of day;
- ``out_of_range``: demand is outside 0..1;
- ``repeated_index``: an earlier valid line of the same kind has the same Index;
- ``ok``.

Fields are matched by header name. Unknown columns are ignored, and absent columns are read as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from panelcast.concurrency import repartition_to_cores
from panelcast.functions import clock, csv_text
from panelcast.sources.schemas import HISTORY, MISSING_TOKENS, TEST, TRAIN, Field
from panelcast.sources.scratch import materialize
from panelcast.sources.stored_table import StoredTable

TABLES_BY_KIND = {table.kind: table for table in (HISTORY, TRAIN, TEST)}
LINE_KEY = ("file_id", "line_no")
OK = "ok"

_QUARANTINE = "quarantine"


class IngestedLines(StoredTable):
    """Accepted rows of each kind and quarantined lines, written together as one table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, f"if(status = '{OK}', kind, '{_QUARANTINE}')")

    def accepted(self, kind: str) -> DataFrame:
        """Return the valid rows of the given kind, with the columns of its input table."""
        return self.read([kind], value_columns([kind]))

    def quarantine(self) -> DataFrame:
        """Return the raw text of the rejected lines, with their line key, kind and status."""
        return self.read([_QUARANTINE], [*LINE_KEY, "kind", "status", "line"])


def value_columns(kinds: Sequence[str]) -> list[str]:
    """Return the names of the typed columns for the given kinds."""
    return list(_group_fields_by_name(kinds))


def ingest(
    deliveries_df: DataFrame, kinds: Sequence[str], folder: str
) -> IngestedLines:
    """Parse files of the given kinds in one pass and store both accepted and rejected lines."""
    lines_df = parse_lines(deliveries_df, kinds)
    if "row_index" in lines_df.columns:
        lines_df = reject_duplicate_indexes(materialize(lines_df, "lines"))
    return IngestedLines(deliveries_df.sparkSession, folder).replace(
        keep_values_or_raw_text(lines_df, kinds)
    )


def parse_lines(
    deliveries_df: DataFrame, kinds: Sequence[str], keep_headers: bool = False
) -> DataFrame:
    """Parse each line into ``LINE_KEY``, ``kind``, ``status``, ``line`` and its typed values.

    The input may be a streaming DataFrame. Retained header lines never get the ``ok`` status.
    """
    fields_by_name = _group_fields_by_name(kinds)
    files_df = repartition_to_cores(
        deliveries_df.filter(col("kind").isin(*kinds))
    ).withColumn("header", csv_text.fields(csv_text.header_line(col("csv_text"))))
    positions = {
        f"{name}_at": _header_position(by_kind)
        for name, by_kind in fields_by_name.items()
    }
    lines_df = (
        files_df.withColumns({"n_fields": size("header"), **positions})
        .select(
            "*", posexplode(csv_text.lines(col("csv_text"))).alias("before", "line")
        )
        .filter(when(col("before") == 0, keep_headers).otherwise(col("line") != ""))
        .withColumns(
            {"line_no": col("before") + 1, "fields": csv_text.fields(col("line"))}
        )
        .withColumns({f"{name}_text": _field_text(name) for name in fields_by_name})
        .withColumns(
            {
                name: _parse_field(name, by_kind)
                for name, by_kind in fields_by_name.items()
            }
        )
    )
    return lines_df.select(
        *LINE_KEY,
        "kind",
        _line_status(fields_by_name).alias("status"),
        "line",
        *fields_by_name,
    )


def reject_duplicate_indexes(lines_df: DataFrame) -> DataFrame:
    """Mark all but the first valid line for each kind and Index as ``repeated_index``.

    First occurrences are found by aggregation and joined back on the unique line key, so a
    heavily repeated Index does not cause data skew.
    """
    is_candidate = (col("status") == OK) & col("row_index").isNotNull()
    first_lines_df = (
        lines_df.filter(is_candidate)
        .groupBy("kind", "row_index")
        .agg(F.min(struct(*LINE_KEY)).alias("place"))
        .select("place.*", lit(True).alias("is_first"))
    )
    flagged_df = (
        lines_df.filter(is_candidate)
        .join(first_lines_df, list(LINE_KEY), "left")
        .withColumn("status", when(col("is_first"), OK).otherwise("repeated_index"))
    )
    return lines_df.filter(~is_candidate).unionByName(flagged_df.drop("is_first"))


def keep_values_or_raw_text(lines_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Null out the raw text of valid lines and the typed values of rejected lines."""
    is_valid = col("status") == OK
    values = {name: when(is_valid, col(name)) for name in value_columns(kinds)}
    return lines_df.withColumns({"line": when(~is_valid, col("line")), **values})


def _group_fields_by_name(kinds: Sequence[str]) -> dict[str, dict[str, Field]]:
    fields_by_name: dict[str, dict[str, Field]] = {}
    for kind in kinds:
        for field in TABLES_BY_KIND[kind].fields:
            fields_by_name.setdefault(field.name, {})[kind] = field
    return fields_by_name


def _header_position(by_kind: dict[str, Field]) -> Column:
    """Return a column's 0-based header position: -1 if absent, null if not in the kind's schema."""
    headers = (
        when(col("kind") == kind, field.header) for kind, field in by_kind.items()
    )
    return (array_position("header", coalesce(*headers)) - 1).cast("int")


def _field_text(name: str) -> Column:
    text = get("fields", f"{name}_at")
    return when(~text.isin(*MISSING_TOKENS), text)


def _parse_field(name: str, by_kind: dict[str, Field]) -> Column:
    (dtype,) = {field.dtype for field in by_kind.values()}
    text = col(f"{name}_text")
    return text if dtype == "string" else csv_text.number(text, dtype)


def _line_status(fields_by_name: dict[str, dict[str, Field]]) -> Column:
    parse_failures = (
        isnotnull(f"{name}_text") & isnull(name) for name in fields_by_name
    )
    missing_required = (
        (col("kind") == kind) & isnull(name)
        for name, by_kind in fields_by_name.items()
        for kind, field in by_kind.items()
        if field.required
    )
    return (
        when(size("fields") != col("n_fields"), "field_count")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(reduce(or_, missing_required), "missing_field")
        .when(~clock.is_valid(col("clock")), "bad_clock")
        .when(~col("demand").between(0, 1), "out_of_range")
        .otherwise(OK)
    )
