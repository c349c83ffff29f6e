"""Listening over time and what it is worth: plays that sound at once, shared accounts, and royalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import event_date, event_time
from encore.operators.timeline import SEGMENT, running_sum, time_segment, with_neighbor
from encore.plans.inputs import StoredStar, distinct_events, plays
from encore.sinks.warehouse import Warehouse

_FAR = 1 << 60  # later than any end of a play


def sounding_plays(rows: DataFrame, account: list[str]) -> DataFrame:
    """Plays with ``until``, the first millisecond at which they no longer sound.

    A play ends with its song, or when its ``account`` starts the next one.
    Plays that start together all sound.
    """
    starts = rows.select(*account, "ts").distinct()
    following = with_neighbor(starts, account, "ts", time_segment(), "ts", prefix="next_", direction="next")
    over = F.col("ts") + F.col("length") * 1000
    until = F.least(F.when(over < _FAR, F.ceil(over).cast("bigint")), "next_ts")
    return rows.join(following, [*account, "ts"]).withColumn("until", F.coalesce(until, F.lit(_FAR)))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most plays that sound at one moment of each day, and the first moment they do.

    Starts and ends are summed up in order of time.  Each hour is summed by
    itself and begins with the plays that earlier hours left sounding, so the
    log is never in one task.
    """
    log = plays(spark, data_dir).where((F.col("length") > 0) & ~F.isnan("length"))
    sounding = sounding_plays(log.select("session_id", "session_item", "ts", "length"), ["session_id"])
    change = F.explode(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
                               F.struct(F.col("until").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change"))))
    moments = (sounding.select(change.alias("c")).select("c.*").groupBy("at")
               .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change")).withColumn("hour", time_segment("at")))
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"))
    before = F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))  # one row an hour
    carried = hours.select("hour", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    counted = moments.withColumn("within", within).join(carried, "hour").where("starts > 0")
    now = F.col("before") + F.col("within")
    best = F.max(F.struct(now.alias("peak"), (-F.col("at")).alias("at"))).alias("best")
    return counted.groupBy(event_date("at").alias("day")).agg(best).select(
        "day", F.col("best.peak").alias("peak"), event_time(-F.col("best.at")).alias("peak_at"))


def parallel_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that play songs in several sessions at the same moment, with for how long and since when.

    A play ends with its song or with the next play of its session, so one
    session never sounds twice at a moment, and the sum of starts and ends so far
    is the number of sessions sounding.  A busy account is summed by hours.
    """
    log = plays(spark, data_dir).where("user_id IS NOT NULL AND length > 0 AND length < double('infinity')")
    session = ["user_id", "session_id"]
    longest = log.groupBy(*session, "ts").agg(F.max("length").alias("length"))  # of plays that start together
    following = with_neighbor(longest, session, "ts", time_segment(), "ts", prefix="next_", direction="next")
    song_ms = F.floor(F.least(F.col("length") * 1000, F.lit(float(_FAR)))).cast("bigint")
    until = F.least(F.col("ts") + song_ms, "next_ts")
    change = F.explode(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("change")),
                               F.struct(until.alias("at"), F.lit(-1).alias("change"))))
    moments = (following.select("user_id", change.alias("c")).groupBy("user_id", F.col("c.at").alias("at"))
               .agg(F.sum("c.change").alias("change")))
    spans = with_neighbor(moments, "user_id", "at", time_segment("at"), "at", prefix="next_", direction="next", keep_segment=True)
    sounding = running_sum(spans, "user_id", "at", SEGMENT, F.col("change"), "sessions")
    lasting = F.col("next_at") - F.col("at")
    several = F.col("sessions") >= 2
    accounts = sounding.groupBy("user_id").agg(
        F.max("sessions").alias("max_sessions"), F.sum(F.when(several, lasting)).alias("parallel_ms"),
        F.sum(F.when(F.col("sessions") >= 1, lasting)).alias("listening_ms"),
        event_time(F.min(F.when(several, F.col("at")))).alias("first_at"))
    return accounts.where("max_sessions >= 2")


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's part of a month's paid plays: of all plays pooled, and on average over paying listeners."""
    paid = distinct_events(spark, data_dir, (F.col("page") == "NextSong") & (F.col("level") == "paid")
                           & F.col("user_id").isNotNull() & F.col("artist").isNotNull())
    month = F.date_format(event_time("ts"), "yyyy-MM").alias("month")
    by_listener = paid.groupBy(month, "user_id", "artist").agg(F.count("*").alias("n"))
    own = by_listener.groupBy("month", "user_id").agg(F.sum("n").alias("own"))
    totals = own.groupBy("month").agg(F.sum("own").alias("all_plays"), F.count("*").alias("listeners"))
    by_artist = by_listener.join(own, ["month", "user_id"]).groupBy("month", "artist").agg(
        F.sum("n").alias("plays"), F.sum(F.col("n") / F.col("own")).alias("parts"))
    return by_artist.join(totals, "month").select(
        "month", "artist", "plays", (F.col("plays") / F.col("all_plays")).alias("pooled_share"),
        (F.col("parts") / F.col("listeners")).alias("listener_share"))


def audience_by_release_decade(wh: Warehouse) -> DataFrame:
    """Plays, listeners and artists by the listeners' gender and the songs' decade, from the stored star.

    The dimensions are sent to every worker while their stored size allows.  A
    dimension may hold an id in several rows; a play counts once in each group
    that it meets.  Songs without a year are a decade of their own, NULL.
    """
    star = StoredStar(wh)
    fact = star.songplays.select("songplay_id", "user_id", "song_id", "artist_id")
    decade = F.when(F.col("year") != 0, F.col("year") - F.col("year") % 10).cast("int").alias("decade")
    met = (fact.join(star.users.select("user_id", "gender"), "user_id")
           .join(star.songs.select("song_id", decade), "song_id")
           .join(star.artists.select("artist_id", "name"), "artist_id"))
    return met.groupBy("gender", "decade").agg(
        F.count_distinct("songplay_id").alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("name").alias("artists"))


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above --
PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong' AND length > 0 AND NOT isnan(length)),
s AS (SELECT session_id, ts, lead(ts) OVER (PARTITION BY session_id ORDER BY ts) AS next_ts
      FROM (SELECT DISTINCT session_id, ts FROM p)),
i AS (SELECT p.ts, LEAST(p.ts + p.length * 1000, s.next_ts) AS until FROM p JOIN s USING (session_id, ts)),
c AS (SELECT a.ts, (SELECT COUNT(*) FROM i WHERE i.ts <= a.ts AND i.until > a.ts) AS n FROM (SELECT DISTINCT ts FROM i) a)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, MAX(n) AS peak, make_timestamp(arg_max(ts, (n, -ts)) * 1000) AS peak_at
FROM c GROUP BY 1
"""

PARALLEL_LISTENING_SQL = """
WITH p AS (SELECT user_id, session_id, ts, MAX(length) AS length FROM activity_log
           WHERE page = 'NextSong' AND user_id IS NOT NULL AND length > 0 AND isfinite(length) GROUP BY ALL),
i AS (SELECT user_id, session_id, ts AS a, LEAST(ts + CAST(floor(length * 1000) AS BIGINT),
             lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts)) AS b FROM p),
t AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS nxt
      FROM (SELECT user_id, a AS t FROM i UNION SELECT user_id, b FROM i)),
c AS (SELECT t.user_id, t.t, nxt - t.t AS ms, COUNT(DISTINCT session_id) AS n
      FROM t JOIN i ON t.user_id = i.user_id AND i.a <= t.t AND i.b > t.t GROUP BY 1, 2, 3)
SELECT user_id, MAX(n) AS max_sessions, SUM(ms) FILTER (n >= 2) AS parallel_ms, SUM(ms) AS listening_ms,
       make_timestamp(MIN(t) FILTER (n >= 2) * 1000) AS first_at
FROM c GROUP BY 1 HAVING MAX(n) >= 2
"""

ARTIST_PAYOUT_SHARES_SQL = """
WITH p AS (SELECT strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, user_id, artist
           FROM (SELECT DISTINCT * FROM activity_log)
           WHERE page = 'NextSong' AND level = 'paid' AND user_id IS NOT NULL AND artist IS NOT NULL),
l AS (SELECT month, user_id, COUNT(*) AS own FROM p GROUP BY 1, 2)
SELECT month, artist, COUNT(*) AS plays, COUNT(*) / (SELECT SUM(own) FROM l WHERE l.month = p.month) AS pooled_share,
       SUM(1 / own) / (SELECT COUNT(*) FROM l WHERE l.month = p.month) AS listener_share
FROM p JOIN l USING (month, user_id) GROUP BY 1, 2
"""

AUDIENCE_BY_RELEASE_DECADE_SQL = """
WITH f AS (SELECT e.rn, e.user_id, s.song_id, s.artist_id, s.sn
           FROM (SELECT *, row_number() OVER () AS rn FROM activity_log) e
           JOIN (SELECT *, row_number() OVER () AS sn FROM song_catalog) s ON e.song = s.title AND e.artist = s.artist_name)
SELECT u.gender, CAST(CASE WHEN so.year <> 0 THEN so.year - so.year % 10 END AS INTEGER) AS decade,
       COUNT(DISTINCT (f.rn, f.sn)) AS plays, COUNT(DISTINCT f.user_id) AS listeners, COUNT(DISTINCT ar.artist_name) AS artists
FROM f JOIN (SELECT DISTINCT user_id, gender FROM activity_log) u ON f.user_id = u.user_id
JOIN (SELECT DISTINCT song_id, year FROM song_catalog) so ON f.song_id = so.song_id
JOIN (SELECT DISTINCT artist_id, artist_name FROM song_catalog) ar ON f.artist_id = ar.artist_id
GROUP BY 1, 2
"""
