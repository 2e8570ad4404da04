"""Schema definitions for the input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

# CSV field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Known categories, ordered by their encoded value.
ROAD_TYPES = ("Residential", "Street", "Highway")
WEATHER_TYPES = ("Sunny", "Rainy", "Foggy", "Snowy")


@dataclass(frozen=True)
class Field:
    """A column definition, with optional Parquet and CSV name overrides.

    A delivered CSV line is rejected if it has no value for a ``required`` column.
    """

    name: str
    dtype: str
    parquet_name: str | None = None
    csv_name: str | None = None
    required: bool = False

    @property
    def column(self) -> str:
        return self.parquet_name or self.name

    @property
    def header(self) -> str:
        return self.csv_name or self.column


@dataclass(frozen=True)
class InputTable:
    """An input table and its schema. ``kind`` is set for tables also delivered as CSV files.

    If ``open_ended`` is true, the CSV files may contain extra columns and free text.
    """

    name: str
    fields: tuple[Field, ...]
    kind: str | None = None
    open_ended: bool = False

    @property
    def file_names(self) -> list[str]:
        return [
            f"{self.name}.parquet",
            *(f"{stem}.csv" for stem in (self.name, self.kind) if stem),
        ]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def parquet_schema(self) -> str:
        return ", ".join(f"{field.column} {field.dtype}" for field in self.fields)


_INDEX_FIELD = Field("row_index", "bigint", csv_name="Index", required=True)
_GEOHASH_FIELD = Field("geohash", "string", required=True)
_DAY_FIELD = Field("day_no", "int", csv_name="day", required=True)
_CLOCK_FIELD = Field("clock", "string", csv_name="timestamp", required=True)
_DEMAND_FIELD = Field("demand", "double")
_LABEL_FIELD = replace(_DEMAND_FIELD, required=True)
_READING_FIELDS = (
    replace(_GEOHASH_FIELD, parquet_name="geohash6"),
    _DAY_FIELD,
    _CLOCK_FIELD,
    _DEMAND_FIELD,
)
_ROW_FIELDS = (_INDEX_FIELD, _GEOHASH_FIELD, _DAY_FIELD, _CLOCK_FIELD)
_COVARIATE_FIELDS = (
    Field("road_type", "string", csv_name="RoadType"),
    Field("lanes", "int", csv_name="NumberofLanes"),
    Field("large_vehicles", "string", csv_name="LargeVehicles"),
    Field("landmarks", "string", csv_name="Landmarks"),
    Field("temperature", "double", csv_name="Temperature"),
    Field("weather", "string", csv_name="Weather"),
)

HISTORY = InputTable("demand_history", _READING_FIELDS, "history")
TRAIN = InputTable(
    "demand_train",
    (*_ROW_FIELDS, _LABEL_FIELD, *_COVARIATE_FIELDS),
    "train",
    open_ended=True,
)
TEST = InputTable(
    "demand_test", (*_ROW_FIELDS, *_COVARIATE_FIELDS), "test", open_ended=True
)
FEED = InputTable(
    "history_feed",
    (Field("message_id", "bigint"), Field("sent_at", "timestamp"), *_READING_FIELDS),
)
DELIVERIES = InputTable(
    "csv_drops",
    (Field("file_id", "bigint"), Field("kind", "string"), Field("csv_text", "string")),
)
EVENTS = InputTable(
    "events",
    (
        Field("user_id", "bigint"),
        Field("ts", "timestamp_ntz"),
        Field("value", "double"),
    ),
)
