"""The seven warehouse tables: column types, required columns, key and layout.

Staging tables mirror the raw deliveries; the star schema is one fact
(``songplays``) and four dimensions.  ``layout`` records how a table is stored:
``songplays`` and ``time`` are bucketed and sorted alike by ``start_time`` so
they join without a shuffle; the dimensions are sorted by their keys and kept
small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "DOUBLE": DoubleType(),
          "TIMESTAMP_NTZ": TimestampNTZType()}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` (importable without a session)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

STAGING_EVENTS = _schema(
    "artist STRING, auth STRING, first_name STRING, gender STRING, session_item INT, "
    "last_name STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration BIGINT, session_id BIGINT, song STRING, status INT, "
    "ts BIGINT, user_agent STRING, user_id BIGINT"
)

STAGING_SONGS = _schema(
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DOUBLE, year INT"
)

SONGPLAYS = _schema(
    "songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id BIGINT, level STRING, "
    "song_id STRING, artist_id STRING, session_id BIGINT, location STRING, user_agent STRING"
)

USERS = _schema(
    "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"
)

SONGS = _schema(
    "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"
)

ARTISTS = _schema(
    "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"
)

TIME = _schema(
    "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday STRING"
)


@dataclass(frozen=True)
class TableSpec:
    """How one warehouse table is declared and stored."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    key: str | None = None
    bucket_by: str | None = None
    sort_by: str | None = None
    small: bool = False
    options: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES: dict[str, TableSpec] = {
    "staging_events": TableSpec("staging_events", STAGING_EVENTS),
    "staging_songs": TableSpec("staging_songs", STAGING_SONGS),
    "songplays": TableSpec(
        "songplays", SONGPLAYS,
        required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
        key="songplay_id", bucket_by="start_time", sort_by="start_time",
    ),
    "users": TableSpec(
        "users", USERS, required=("user_id", "first_name", "last_name", "gender"),
        key="user_id", sort_by="user_id", small=True,
    ),
    "songs": TableSpec(
        "songs", SONGS, required=("song_id", "title", "artist_id", "year"),
        key="song_id", sort_by="year", small=True,
    ),
    "artists": TableSpec(
        "artists", ARTISTS, required=("artist_id", "name"), key="artist_id", small=True,
    ),
    "time": TableSpec(
        "time", TIME,
        required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
        key="start_time", bucket_by="start_time", sort_by="start_time",
    ),
}

STAGING_TABLES = ("staging_events", "staging_songs")
STAR_TABLES = ("songplays", "users", "songs", "artists", "time")
ALL_TABLES = STAGING_TABLES + STAR_TABLES

QUARANTINE = _schema(
    "source STRING, path STRING, line_no INT, line STRING, reason STRING"
)
