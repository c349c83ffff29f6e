"""The staging tables and the star tables derived from them, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.operators import star
from encore.operators.ids import with_surrogate_id
from encore.sources.tables import activity_log, song_catalog


@dataclass
class Star:
    """Staging inputs and the five star tables built from them (not written)."""

    events: DataFrame
    catalog: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(activity_log(spark, data_dir), song_catalog(spark, data_dir))

    @property
    def songplay_rows(self) -> DataFrame:
        return star.songplay_rows(self.events, self.catalog)

    @property
    def songplays(self) -> DataFrame:
        return with_surrogate_id(self.songplay_rows, "songplay_id")

    @property
    def users(self) -> DataFrame:
        return star.user_rows(self.events)

    @property
    def songs(self) -> DataFrame:
        return star.song_rows(self.catalog)

    @property
    def artists(self) -> DataFrame:
        return star.artist_rows(self.catalog)

    @property
    def time(self) -> DataFrame:
        return star.time_rows(self.events)

    def frames(self) -> dict[str, DataFrame]:
        return {"staging_events": self.events, "staging_songs": self.catalog,
                "songplays": self.songplays, "users": self.users, "songs": self.songs,
                "artists": self.artists, "time": self.time}


class StoredStar:
    """The star as stored in a warehouse, with the same properties as :class:`Star`.

    Dimensions come through :meth:`Warehouse.dimension`, so they are broadcast
    when their stored size allows; ``songplays`` and ``time`` keep their shared
    bucketing by ``start_time``, so joining them moves no rows.
    """

    def __init__(self, warehouse):
        self.wh = warehouse

    @property
    def songplay_rows(self) -> DataFrame:
        return self.wh.table("songplays")

    @property
    def songplays(self) -> DataFrame:
        return self.wh.table("songplays")

    @property
    def users(self) -> DataFrame:
        return self.wh.dimension("users")

    @property
    def songs(self) -> DataFrame:
        return self.wh.dimension("songs")

    @property
    def artists(self) -> DataFrame:
        return self.wh.dimension("artists")

    @property
    def time(self) -> DataFrame:
        return self.wh.table("time")


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows of the activity log, repeated deliveries once."""
    return star.dedup_copies(star.plays(activity_log(spark, data_dir)))


def distinct_events(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Rows of the activity log, repeated deliveries once; ``where`` filters before the dedup."""
    events = activity_log(spark, data_dir)
    return star.dedup_copies(events if where is None else events.where(where))
