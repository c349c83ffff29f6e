"""Star-schema builds from the two staging tables.

All builds are declarative: Catalyst prunes the 18 staging columns to the few
each build reads, infers ``IS NOT NULL`` on join keys and pushes it into the
scan, and plans ``distinct`` as a two-phase hash aggregate (copies collapse
map-side before the shuffle, so a huge group of copies costs one row per task).

The joins carry no broadcast hint: the catalogue grows with the data, so the
planner broadcasts it only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at run time) and falls
back to a sort-merge join with skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparts import calendar_parts, start_time

PLAY_PAGE = "NextSong"

SONGPLAY_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                    "location", "user_agent"]


def is_play() -> Column:
    """True for log rows that are song plays."""
    return F.col("page") == PLAY_PAGE


def plays(events: DataFrame) -> DataFrame:
    """Rows of the log that are song plays."""
    return events.where(is_play())


# Log rows equal in these columns are copies of one delivery of an event.
COPY_KEY = ["session_id", "session_item"]


def dedup_copies(events: DataFrame) -> DataFrame:
    """The log with repeated deliveries of an event kept once.

    Rows that share (session_id, session_item) are exact copies, so keeping one
    row per key equals whole-row ``distinct``; but Spark plans it as an
    aggregate of ``first()`` values, which collapses copies before the shuffle
    *and* lets column pruning drop every column the caller does not use.
    Filters on row attributes may be applied before this step: copies agree
    on every column.
    """
    return events.dropDuplicates(COPY_KEY)


def match_catalog(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Pairs (event, catalogue row) with equal title and artist name, compared exactly.

    Case, blanks and Unicode form all matter and NULL never matches.  Every
    matching catalogue row yields a row, so repeats on either side multiply.
    """
    e, s = events.alias("e"), songs.alias("s")
    return e.join(s, (F.col("e.song") == F.col("s.title"))
                  & (F.col("e.artist") == F.col("s.artist_name")), "inner")


def songplay_rows(events: DataFrame, songs: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The fact rows of a play table, without ``songplay_id``; ``keep`` names further event columns."""
    return match_catalog(events, songs).select(
        start_time(F.col("e.ts")).alias("start_time"),
        F.col("e.user_id").alias("user_id"),
        F.col("e.level").alias("level"),
        F.col("s.song_id").alias("song_id"),
        F.col("s.artist_id").alias("artist_id"),
        F.col("e.session_id").alias("session_id"),
        F.col("e.location").alias("location"),
        F.col("e.user_agent").alias("user_agent"),
        *[F.col(f"e.{c}").alias(c) for c in keep],
    )


def clean_songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows counting only plays, each distinct event once, against distinct catalogue rows."""
    return songplay_rows(dedup_copies(plays(events)), songs.distinct())


def user_rows(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) rows of logged-in events."""
    return (events.where(F.col("user_id").isNotNull())
            .select("user_id", "first_name", "last_name", "gender", "level").distinct())


def song_rows(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows of the catalogue."""
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def artist_rows(songs: DataFrame) -> DataFrame:
    """Distinct artist rows; every spelling of an artist's location is its own row."""
    return (songs.where(F.col("artist_id").isNotNull())
            .select("artist_id",
                    F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time_rows(events: DataFrame) -> DataFrame:
    """One row per distinct event second of every event, with its calendar parts."""
    seconds = events.select(start_time("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_parts("start_time"))
