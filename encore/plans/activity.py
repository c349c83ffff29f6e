"""Reports over the activity log: sessions, pages, errors, listeners and plays.

Unless a report says otherwise, exact repeated log rows count once
(``distinct`` is a two-phase aggregate, so copies collapse map-side) and times
are UTC, derived from epoch milliseconds without the session time zone.
Ratios use ``try_divide`` so an empty denominator gives NULL, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import event_date, event_time, weekday_number
from encore.operators.timeline import (SEGMENT, block_segment, count_before, running_count, time_segment,
                                       with_neighbor)
from encore.operators.star import is_play
from encore.plans.inputs import distinct_events, plays
from encore.sources.tables import activity_log

SEQUENCE = ["ts", "session_id", "session_item"]


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _songs_played() -> F.Column:
    return F.count_distinct(F.when(is_play(), F.col("song")), F.when(is_play(), F.col("artist")))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged session: user, start, end, length, events, plays, songs."""
    ev = distinct_events(spark, data_dir)
    return ev.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        event_time(F.min("ts")).alias("started"),
        event_time(F.max("ts")).alias("ended"),
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("seconds"),
        F.count("*").alias("events"),
        _count_if(is_play()).alias("plays"),
        _songs_played().alias("songs"),
        _count_if(F.col("user_id").isNull()).alias("logged_out_events"),
    )


def sessionize_by_gap(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Split each user's activity into sessions at gaps longer than ``gap_ms``."""
    ev = distinct_events(spark, data_dir, where=F.col("user_id").isNotNull())
    return sessions_from_rows(ev, gap_ms)


def sessions_from_rows(ev: DataFrame, gap_ms: int) -> DataFrame:
    """Gap sessions of logged-in rows: (user_id, session_start, session_end, events, plays)."""
    seg = time_segment("ts")
    prev = with_neighbor(ev.select("user_id", "ts", "session_id", "session_item", "page"),
                         "user_id", SEQUENCE, seg, ["ts"], keep_segment=True)
    starts = F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms)
    # The second pass reuses the first one's (user, segment) partitioning.
    numbered = running_count(prev, "user_id", SEQUENCE, SEGMENT, starts, "session_no")
    return numbered.groupBy("user_id", "session_no").agg(
        event_time(F.min("ts")).alias("session_start"),
        event_time(F.max("ts")).alias("session_end"),
        F.count("*").alias("events"),
        _count_if(is_play()).alias("plays"),
    ).drop("session_no")


def page_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and page: events, distinct users and events not logged in."""
    ev = distinct_events(spark, data_dir)
    logged_out = ~F.coalesce(F.col("auth").isin("Logged In", "Cancelled"), F.lit(False))
    return ev.groupBy(event_date("ts").alias("day"), "page").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(logged_out).alias("logged_out"),
    )


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests, 404 errors, 307 redirects and the error share."""
    ev = distinct_events(spark, data_dir)
    out = ev.groupBy(event_date("ts").alias("day")).agg(
        F.count("*").alias("requests"),
        _count_if(F.col("status") == 404).alias("errors"),
        _count_if(F.col("status") == 307).alias("redirects"),
    )
    return out.withColumn("error_rate", F.try_divide(F.col("errors").cast("double"), F.col("requests")))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a user's level, with the plays the user had before it."""
    ev = (distinct_events(spark, data_dir, where=F.col("user_id").isNotNull())
          .select("user_id", "ts", "session_id", "session_item", "level", "page"))
    seg = time_segment("ts")
    prev = with_neighbor(ev, "user_id", SEQUENCE, seg, ["level", "ts"], keep_segment=True)
    counted = count_before(prev, "user_id", "ts", SEGMENT, is_play(), "plays_before")
    changes = counted.where(F.col("prev_ts").isNotNull()
                            & ~F.col("level").eqNullSafe(F.col("prev_level")))
    return changes.select("user_id", event_time("ts").alias("changed_at"),
                          F.col("prev_level").alias("from_level"),
                          F.col("level").alias("to_level"), "plays_before")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's levels as validity intervals: one row per run of equal levels."""
    ev = (distinct_events(spark, data_dir, where=F.col("user_id").isNotNull())
          .select("user_id", "ts", "session_id", "session_item", "level"))
    seg = time_segment("ts")
    prev = with_neighbor(ev, "user_id", SEQUENCE, seg, ["level", "ts"], keep_segment=True)
    starts = F.col("prev_ts").isNull() | ~F.col("level").eqNullSafe(F.col("prev_level"))
    runs = running_count(prev, "user_id", SEQUENCE, SEGMENT, starts, "run_no")
    per_run = runs.groupBy("user_id", "run_no").agg(
        F.min_by("level", F.struct(*SEQUENCE)).alias("level"),
        F.min("ts").alias("first_ts"),
        F.count("*").alias("events"))
    # One row per run: a user's runs are few, so this window stays small.
    w = Window.partitionBy("user_id").orderBy("run_no")
    return per_run.select(
        "user_id", "level", event_time("first_ts").alias("valid_from"),
        event_time(F.lead("first_ts").over(w)).alias("valid_to"), "events")


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who confirmed a cancellation, with their activity before it."""
    ev = distinct_events(spark, data_dir, where=F.col("user_id").isNotNull())
    churn = (ev.where(F.col("page") == "Cancellation Confirmation").groupBy("user_id").agg(
        F.min("ts").alias("churn_ts"),
        F.min_by("level", F.struct(*SEQUENCE)).alias("level")))
    j = ev.select("user_id", "ts", "page", "registration").join(churn, "user_id")
    return j.groupBy("user_id").agg(
        event_time(F.first("churn_ts")).alias("churned_at"),
        F.first("level").alias("level"),
        _count_if(is_play() & (F.col("ts") < F.col("churn_ts"))).alias("plays"),
        F.count_distinct(event_date("ts")).alias("active_days"),
        F.max("registration").alias("registration"),
    )


def _year_month(t) -> F.Column:
    return F.format_string("%04d-%02d", F.year(t), F.month(t))


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registration-month cohort active in each month."""
    ev = activity_log(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("registration").isNotNull())
    cohorts = ev.groupBy("user_id").agg(_year_month(event_time(F.min("registration"))).alias("cohort"))
    months = ev.select("user_id", _year_month(event_time("ts")).alias("activity_month")).distinct()
    active = (months.join(cohorts, "user_id").groupBy("cohort", "activity_month")
              .agg(F.count("*").alias("active_users")))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_users"))
    return active.join(sizes, "cohort").select(
        "cohort", "activity_month", "active_users", "cohort_users",
        F.try_divide(F.col("active_users").cast("double"), F.col("cohort_users")).alias("retention"))


def platform(user_agent: str = "user_agent") -> F.Column:
    """Client platform from the user-agent text; the first matching rule wins."""
    ua = F.col(user_agent)
    # Substring (case-sensitive) -> platform, in priority order.
    rules = [("iPhone", "ios"), ("Android", "android"), ("Windows NT", "windows"),
             ("Macintosh", "mac"), ("Linux", "linux")]
    out = F.lit("other")
    for needle, name in reversed(rules):
        out = F.when(F.coalesce(ua.contains(needle), F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _share_of_total(df: DataFrame, part: str, out: str) -> DataFrame:
    # ``df`` is already aggregated to a handful of rows; the total rides a window over them.
    total = F.sum(part).over(Window.partitionBy(F.lit(1)))
    return df.withColumn(out, F.try_divide(F.col(part).cast("double"), total))


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, plays and listeners per client platform, with the share of all plays."""
    ev = distinct_events(spark, data_dir)
    per = ev.groupBy(platform().alias("platform")).agg(
        F.count("*").alias("events"), _count_if(is_play()).alias("plays"),
        F.count_distinct("user_id").alias("users"))
    return _share_of_total(per, "plays", "play_share")


def region(location: str = "location") -> F.Column:
    """Region code: the text after the last ', ' of a location, white space trimmed."""
    loc = F.col(location)
    tail = F.substring_index(loc, ", ", -1)
    return F.when(F.instr(loc, ", ") > 0, F.regexp_replace(tail, r"^\s+|\s+$", ""))


def plays_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per listener region; NULL is its own group."""
    return plays(spark, data_dir).groupBy(region().alias("region")).agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile row per listener."""
    ev = distinct_events(spark, data_dir, where=F.col("user_id").isNotNull())
    out = ev.groupBy("user_id").agg(
        event_time(F.min("ts")).alias("first_seen"),
        event_time(F.max("ts")).alias("last_seen"),
        F.count_distinct("session_id").alias("sessions"),
        F.count("*").alias("events"),
        _count_if(is_play()).alias("plays"),
        _songs_played().alias("songs"),
        _count_if(is_play() & (F.col("level") == "paid")).alias("_paid"),
        _count_if(F.col("page") == "Thumbs Up").alias("thumbs_up"),
        _count_if(F.col("page") == "Thumbs Down").alias("thumbs_down"),
    )
    return out.select("user_id", "first_seen", "last_seen", "sessions", "events", "plays", "songs",
                      F.try_divide(F.col("_paid").cast("double"), F.col("plays")).alias("paid_share"),
                      "thumbs_up", "thumbs_down")


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs a listener played at least twice, with first and last listen."""
    p = plays(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("song").isNotNull()
                                     & F.col("artist").isNotNull())
    out = p.groupBy("user_id", "song", "artist").agg(
        F.count("*").alias("listens"), event_time(F.min("ts")).alias("first_at"),
        event_time(F.max("ts")).alias("last_at"))
    return out.where(F.col("listens") >= 2)


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one song being followed by another play in the same session."""
    p = plays(spark, data_dir).select("session_id", "session_item", "ts", "song", "artist")
    order = ["session_item", "ts"]
    prev = with_neighbor(p, "session_id", order, block_segment("session_item"), ["song", "artist"])
    t = prev.select(F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
                    F.col("song").alias("to_song"), F.col("artist").alias("to_artist"))
    t = t.dropna()
    return t.groupBy("from_song", "from_artist", "to_song", "to_artist").agg(
        F.count("*").alias("transitions"))


def skipped_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: plays judged by the next row of the session, and the share skipped."""
    ev = distinct_events(spark, data_dir).select("session_id", "session_item", "ts", "page",
                                                  "length", "song", "artist")
    nxt = with_neighbor(ev, "session_id", ["session_item", "ts"], block_segment("session_item"),
                        ["ts"], prefix="next_", direction="next")
    judged = nxt.where(is_play() & F.col("length").isNotNull() & F.col("next_ts").isNotNull())
    skipped = (F.col("next_ts") - F.col("ts")) < F.col("length") * 1000
    out = judged.groupBy("song", "artist").agg(F.count("*").alias("judged"),
                                               _count_if(skipped).alias("skipped"))
    return out.withColumn("skip_rate", F.try_divide(F.col("skipped").cast("double"), F.col("judged")))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: events, active, paying and new listeners, and plays."""
    ev = distinct_events(spark, data_dir)
    day = event_date("ts").alias("day")
    daily = ev.groupBy(day).agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
        _count_if(is_play()).alias("plays"))
    first = (ev.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(event_date(F.min("ts")).alias("day"))
             .groupBy("day").agg(F.count("*").alias("new_users")))
    out = daily.join(first, "day", "left")
    return out.select("day", "events", "active_users", "paid_users",
                      F.coalesce("new_users", F.lit(0)).alias("new_users"), "plays")


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and paid plays per UTC hour of day."""
    return plays(spark, data_dir).groupBy(F.hour(event_time("ts")).alias("hour")).agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners"),
        _count_if(F.col("level") == "paid").alias("paid_plays"))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC day of week (Sunday = 0) and level."""
    return plays(spark, data_dir).groupBy(
        weekday_number(event_time("ts")).alias("weekday"), "level").agg(F.count("*").alias("plays"))


def monthly_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid plays per UTC month, with the paid share."""
    t = event_time("ts")
    out = plays(spark, data_dir).groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        _count_if(F.col("level") == "free").alias("free_plays"),
        _count_if(F.col("level") == "paid").alias("paid_plays"))
    return out.withColumn("paid_share", F.try_divide(
        F.col("paid_plays").cast("double"), F.col("free_plays") + F.col("paid_plays")))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of their first look at the upgrade page: free listeners, those who then submitted, those who then paid.

    Each listener counts once, in one month.  Whether a step was followed by another needs
    only the last time of the other, so paid rows, the bulk of the log, are never joined.
    """
    ev = activity_log(spark, data_dir).where(F.col("user_id").isNotNull())
    viewers = ev.groupBy("user_id").agg(
        F.min(F.when((F.col("page") == "Upgrade") & (F.col("level") == "free"), F.col("ts"))).alias("viewed"),
        F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("last_paid")).where(F.col("viewed").isNotNull())
    times = ev.where(F.col("page") == "Submit Upgrade").select(F.col("user_id").alias("_user"), F.col("ts").alias("_ts"))
    steps = (viewers.join(times, (F.col("user_id") == F.col("_user")) & (F.col("_ts") > F.col("viewed")), "left")
             .groupBy("user_id", "viewed", "last_paid").agg(F.min("_ts").alias("submitted")))
    return steps.groupBy(F.substring(event_date("viewed").cast("string"), 1, 7).alias("month")).agg(
        F.count("*").alias("viewers"), F.count("submitted").alias("submitters"),
        _count_if(F.col("last_paid") > F.col("submitted")).alias("payers"))


def monthly_subscriber_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying subscribers at the start and end of each month, and how their number changed in between.

    A user's state lasts from one log row to the next, so it can only change in
    months in which the user has rows.  Only the last row of each user and month
    is compared with the one before it.
    """
    ev = activity_log(spark, data_dir).where(F.col("user_id").isNotNull())
    gone = F.col("page") == "Cancellation Confirmation"
    state = F.struct(((F.col("level") == "paid") & ~gone).alias("pays"), gone.alias("gone"))
    last = ev.groupBy("user_id", F.trunc(event_date("ts"), "month").alias("first_day")).agg(
        F.max_by(state, F.struct(*SEQUENCE)).alias("state"))
    before = F.lag("state.pays").over(Window.partitionBy("user_id").orderBy("first_day"))  # one row a month
    changes = last.select("first_day", "state.*", before.alias("paid_before"))
    ended = F.col("paid_before") & ~F.col("pays")
    counts = changes.groupBy("first_day").agg(
        F.count_if(F.col("paid_before").isNull() & F.col("pays")).alias("newcomers"),
        F.count_if(~F.col("paid_before") & F.col("pays")).alias("upgraded"),
        F.count_if(ended & ~F.col("gone")).alias("downgraded"),
        F.count_if(ended & F.col("gone")).alias("cancelled"))
    # Months without rows follow the one before them and change nothing.
    by_month = Window.orderBy("first_day")  # one row a month
    last_quiet = F.coalesce(F.add_months(F.lead("first_day").over(by_month), -1), "first_day")
    every = counts.withColumn("quiet", last_quiet).select("*", F.explode(
        F.expr("sequence(first_day, quiet, interval 1 month)")).alias("month_day"))
    moves = ["newcomers", "upgraded", "downgraded", "cancelled"]
    moved = every.select("month_day", *[F.when(F.col("month_day") == F.col("first_day"), F.col(c)).otherwise(0).alias(c) for c in moves])
    gain = F.expr("newcomers + upgraded - downgraded - cancelled")
    closing = F.sum(gain).over(Window.orderBy("month_day"))
    return moved.withColumn("closing", closing).select(
        F.date_format("month_day", "yyyy-MM").alias("month"), (F.col("closing") - gain).alias("opening"), *moves, "closing")


def top_artists(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most played artist names; ties by name."""
    out = plays(spark, data_dir).where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners"))
    return out.orderBy(F.desc("plays"), "artist").limit(n)


def _song_counts(p: DataFrame, *keys) -> DataFrame:
    return (p.where(F.col("song").isNotNull() & F.col("artist").isNotNull())
            .groupBy(*keys, "song", "artist").agg(F.count("*").alias("plays")))


def top_songs_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each day's ``k`` most played songs, ties sharing a rank."""
    counts = _song_counts(plays(spark, data_dir), event_date("ts").alias("day"))
    # rank() <= k lets Spark keep only the top rows per day before the shuffle.
    r = F.rank().over(Window.partitionBy("day").orderBy(F.desc("plays")))
    return counts.withColumn("rank", r).where(F.col("rank") <= k)


def top_songs_by_level(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most played songs among free plays and among paid plays."""
    p = plays(spark, data_dir).where(F.col("level").isin("free", "paid"))
    counts = _song_counts(p, "level")
    r = F.rank().over(Window.partitionBy("level").orderBy(F.desc("plays")))
    return counts.withColumn("rank", r).where(F.col("rank") <= k).select(
        "level", "song", "artist", "plays", "rank")


def user_favorite_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's most played artist (ties: smallest name) and its share."""
    p = plays(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("artist").isNotNull())
    per = p.groupBy("user_id", "artist").agg(F.count("*").alias("artist_plays"))
    # min_by over (-plays, artist) picks the favourite with a partial aggregate, no per-user sort.
    best = F.min_by(F.struct("artist", "artist_plays"), F.struct(-F.col("artist_plays"), "artist"))
    top = per.groupBy("user_id").agg(best.alias("_b"), F.sum("artist_plays").alias("total_plays"))
    return top.select("user_id", "_b.artist", "_b.artist_plays", "total_plays",
                      F.try_divide(F.col("_b.artist_plays").cast("double"),
                                   F.col("total_plays")).alias("share"))


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and seconds listened per listener and level."""
    p = plays(spark, data_dir).where(F.col("user_id").isNotNull())
    out = p.groupBy("user_id", "level").agg(
        F.count("*").alias("plays"), F.sum("length").alias("_sum"), F.count("length").alias("_n"))
    return out.select("user_id", "level", "plays", F.coalesce("_sum", F.lit(0.0)).alias("seconds"),
                      F.try_divide(F.col("_sum"), F.col("_n")).alias("avg_seconds"))


def song_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays per song with a trailing seven-day total and first day played."""
    counts = _song_counts(plays(spark, data_dir), event_date("ts").alias("day"))
    # One row per song and day: a song's window holds at most one row per day.
    w = Window.partitionBy("song", "artist")
    days = F.unix_date("day")
    trailing = w.orderBy(days).rangeBetween(-6, 0)
    return counts.select("song", "artist", "day", "plays",
                         F.sum("plays").over(trailing).alias("plays_7d"),
                         F.min("day").over(w).alias("first_day"))


def latest_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: attributes and level of the latest event, first and last seen."""
    ev = activity_log(spark, data_dir).where(F.col("user_id").isNotNull())
    latest = F.max_by(F.struct("first_name", "last_name", "gender", "level"), F.struct(*SEQUENCE))
    out = ev.groupBy("user_id").agg(latest.alias("_l"), F.min("ts").alias("_first"),
                                    F.max("ts").alias("_last"))
    return out.select("user_id", "_l.first_name", "_l.last_name", "_l.gender", "_l.level",
                      event_time("_first").alias("first_seen"), event_time("_last").alias("last_seen"))


# -- reference SQL (DuckDB dialect) over the raw tables, used to test the plans above --
_DISTINCT_LOG = "(SELECT DISTINCT * FROM activity_log)"
_PLAYS = "(SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong')"
_ET = "make_timestamp(ts * 1000)"

SESSION_SUMMARY_SQL = f"""
SELECT session_id, MAX(user_id) AS user_id, make_timestamp(MIN(ts) * 1000) AS started,
       make_timestamp(MAX(ts) * 1000) AS ended, (MAX(ts) - MIN(ts)) / 1000.0 AS seconds,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN [song, artist] END) AS songs,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS logged_out_events
FROM {_DISTINCT_LOG} GROUP BY session_id
"""

SESSIONIZE_BY_GAP_SQL = f"""
WITH r AS (SELECT user_id, ts, page, session_id, session_item FROM {_DISTINCT_LOG} WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(ts) OVER w IS NULL OR ts - LAG(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id, session_item)),
n AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts, session_id, session_item
                             ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT user_id, make_timestamp(MIN(ts) * 1000) AS session_start, make_timestamp(MAX(ts) * 1000) AS session_end,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY user_id, k
"""

PAGE_COUNTS_DAILY_SQL = f"""
SELECT CAST({_ET} AS DATE) AS day, page, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE auth IS NULL OR auth NOT IN ('Logged In', 'Cancelled')) AS logged_out
FROM {_DISTINCT_LOG} GROUP BY 1, 2
"""

ERROR_RATE_DAILY_SQL = f"""
SELECT CAST({_ET} AS DATE) AS day, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status = 404) AS errors,
       COUNT(*) FILTER (WHERE status = 307) AS redirects,
       COUNT(*) FILTER (WHERE status = 404) / COUNT(*) AS error_rate
FROM {_DISTINCT_LOG} GROUP BY 1
"""

LEVEL_CHANGES_SQL = f"""
WITH r AS (SELECT user_id, ts, session_id, session_item, level, page FROM {_DISTINCT_LOG} WHERE user_id IS NOT NULL),
l AS (SELECT *, LAG(level) OVER w AS prev_level, LAG(ts) OVER w AS prev_ts
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id, session_item))
SELECT l.user_id, make_timestamp(l.ts * 1000) AS changed_at, l.prev_level AS from_level, l.level AS to_level,
       (SELECT COUNT(*) FROM r p WHERE p.user_id = l.user_id AND p.page = 'NextSong' AND p.ts < l.ts) AS plays_before
FROM l WHERE l.prev_ts IS NOT NULL AND l.level IS DISTINCT FROM l.prev_level
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (SELECT user_id, ts, session_id, session_item, level FROM {_DISTINCT_LOG} WHERE user_id IS NOT NULL),
l AS (SELECT *, CASE WHEN LAG(ts) OVER w IS NULL OR level IS DISTINCT FROM LAG(level) OVER w THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id, session_item)),
n AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts, session_id, session_item
                             ROWS UNBOUNDED PRECEDING) AS k FROM l),
runs AS (SELECT user_id, k, arg_min(level, [ts, session_id, session_item]) AS level, MIN(ts) AS first_ts,
                COUNT(*) AS events FROM n GROUP BY user_id, k)
SELECT user_id, level, make_timestamp(first_ts * 1000) AS valid_from,
       make_timestamp(LEAD(first_ts) OVER (PARTITION BY user_id ORDER BY k) * 1000) AS valid_to, events
FROM runs
"""

CHURNED_USERS_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_LOG} WHERE user_id IS NOT NULL),
c AS (SELECT user_id, MIN(ts) AS churn_ts, arg_min(level, [ts, session_id, session_item]) AS level
      FROM r WHERE page = 'Cancellation Confirmation' GROUP BY user_id)
SELECT c.user_id, make_timestamp(c.churn_ts * 1000) AS churned_at, c.level,
       COUNT(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < c.churn_ts) AS plays,
       COUNT(DISTINCT CAST(make_timestamp(r.ts * 1000) AS DATE)) AS active_days,
       MAX(r.registration) AS registration
FROM c JOIN r USING (user_id) GROUP BY c.user_id, c.churn_ts, c.level
"""

REGISTRATION_COHORT_RETENTION_SQL = """
WITH r AS (SELECT * FROM activity_log WHERE user_id IS NOT NULL AND registration IS NOT NULL),
c AS (SELECT user_id, strftime(make_timestamp(MIN(registration) * 1000), '%Y-%m') AS cohort FROM r GROUP BY user_id),
m AS (SELECT DISTINCT user_id, strftime(make_timestamp(ts * 1000), '%Y-%m') AS activity_month FROM r),
a AS (SELECT cohort, activity_month, COUNT(*) AS active_users FROM m JOIN c USING (user_id) GROUP BY 1, 2),
s AS (SELECT cohort, COUNT(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort, activity_month, active_users, cohort_users, active_users / cohort_users AS retention
FROM a JOIN s USING (cohort)
"""

PLATFORM_SHARE_SQL = f"""
WITH p AS (SELECT CASE WHEN contains(user_agent, 'iPhone') THEN 'ios' WHEN contains(user_agent, 'Android') THEN 'android'
                       WHEN contains(user_agent, 'Windows NT') THEN 'windows' WHEN contains(user_agent, 'Macintosh') THEN 'mac'
                       WHEN contains(user_agent, 'Linux') THEN 'linux' ELSE 'other' END AS platform, *
           FROM {_DISTINCT_LOG})
SELECT platform, COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT user_id) AS users,
       (COUNT(*) FILTER (WHERE page = 'NextSong')) / SUM(COUNT(*) FILTER (WHERE page = 'NextSong')) OVER () AS play_share
FROM p GROUP BY platform
"""

PLAYS_BY_REGION_SQL = f"""
SELECT CASE WHEN position(', ' IN location) > 0
            THEN regexp_replace(regexp_extract(location, '.*, (.*)$', 1), '^\\s+|\\s+$', '', 'g') END AS region,
       COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM {_PLAYS} GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, make_timestamp(MIN(ts) * 1000) AS first_seen, make_timestamp(MAX(ts) * 1000) AS last_seen,
       COUNT(DISTINCT session_id) AS sessions, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN [song, artist] END) AS songs,
       (COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'paid'))
         / NULLIF(COUNT(*) FILTER (WHERE page = 'NextSong'), 0) AS paid_share,
       COUNT(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       COUNT(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down
FROM {_DISTINCT_LOG} WHERE user_id IS NOT NULL GROUP BY user_id
"""

REPEAT_LISTENS_SQL = f"""
SELECT user_id, song, artist, COUNT(*) AS listens, make_timestamp(MIN(ts) * 1000) AS first_at,
       make_timestamp(MAX(ts) * 1000) AS last_at
FROM {_PLAYS} WHERE user_id IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""

SONG_TRANSITIONS_SQL = f"""
WITH t AS (SELECT LAG(song) OVER w AS from_song, LAG(artist) OVER w AS from_artist, song AS to_song, artist AS to_artist
           FROM {_PLAYS} WINDOW w AS (PARTITION BY session_id ORDER BY session_item, ts))
SELECT from_song, from_artist, to_song, to_artist, COUNT(*) AS transitions FROM t
WHERE from_song IS NOT NULL AND from_artist IS NOT NULL AND to_song IS NOT NULL AND to_artist IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

SKIPPED_PLAYS_SQL = f"""
WITH n AS (SELECT *, LEAD(ts) OVER (PARTITION BY session_id ORDER BY session_item, ts) AS next_ts FROM {_DISTINCT_LOG})
SELECT song, artist, COUNT(*) AS judged, COUNT(*) FILTER (WHERE next_ts - ts < length * 1000) AS skipped,
       (COUNT(*) FILTER (WHERE next_ts - ts < length * 1000)) / COUNT(*) AS skip_rate
FROM n WHERE page = 'NextSong' AND length IS NOT NULL AND next_ts IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT *, CAST({_ET} AS DATE) AS day FROM {_DISTINCT_LOG}),
f AS (SELECT CAST(make_timestamp(MIN(ts) * 1000) AS DATE) AS day, user_id FROM d WHERE user_id IS NOT NULL GROUP BY user_id),
nu AS (SELECT day, COUNT(*) AS new_users FROM f GROUP BY day)
SELECT d.day, COUNT(*) AS events, COUNT(DISTINCT user_id) AS active_users,
       COUNT(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users,
       COALESCE(ANY_VALUE(nu.new_users), 0) AS new_users, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM d LEFT JOIN nu USING (day) GROUP BY d.day
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_ET}) AS INTEGER) AS hour, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
       COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM {_PLAYS} GROUP BY 1
"""

PLAYS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({_ET}) AS INTEGER) AS weekday, level, COUNT(*) AS plays FROM {_PLAYS} GROUP BY 1, 2
"""

UPGRADE_FUNNEL_SQL = """
WITH v AS (SELECT user_id, MIN(ts) AS viewed FROM activity_log
           WHERE user_id IS NOT NULL AND page = 'Upgrade' AND level = 'free' GROUP BY 1 HAVING MIN(ts) IS NOT NULL),
s AS (SELECT v.user_id, v.viewed, MIN(a.ts) AS submitted FROM v LEFT JOIN activity_log a
      ON a.user_id = v.user_id AND a.page = 'Submit Upgrade' AND a.ts > v.viewed GROUP BY 1, 2),
p AS (SELECT s.user_id, s.viewed, s.submitted, MIN(a.ts) AS paid FROM s LEFT JOIN activity_log a
      ON a.user_id = s.user_id AND a.level = 'paid' AND a.ts > s.submitted GROUP BY 1, 2, 3)
SELECT strftime(make_timestamp(viewed * 1000), '%Y-%m') AS month, COUNT(*) AS viewers,
       COUNT(submitted) AS submitters, COUNT(paid) AS payers
FROM p GROUP BY 1
"""

MONTHLY_SUBSCRIBER_BALANCE_SQL = f"""
WITH e AS (SELECT user_id, {_ET} AS t, (ts, session_id, session_item) AS nth, page = 'Cancellation Confirmation' AS gone,
                  level = 'paid' AND page <> 'Cancellation Confirmation' AS pays
           FROM activity_log WHERE user_id IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', MIN(t)), MAX(t), INTERVAL 1 MONTH)) AS m FROM e),
s AS (SELECT m, user_id, arg_max(pays, nth) FILTER (t < m) AS was, arg_max(pays, nth) AS is_now, arg_max(gone, nth) AS gone
      FROM m JOIN e ON t < m + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS month, COUNT(*) FILTER (was) AS opening, COUNT(*) FILTER (was IS NULL AND is_now) AS newcomers,
       COUNT(*) FILTER (NOT was AND is_now) AS upgraded, COUNT(*) FILTER (was AND NOT is_now AND NOT gone) AS downgraded,
       COUNT(*) FILTER (was AND NOT is_now AND gone) AS cancelled, COUNT(*) FILTER (is_now) AS closing
FROM s GROUP BY m
"""

MONTHLY_PLAYS_BY_LEVEL_SQL = f"""
SELECT CAST(year({_ET}) AS INTEGER) AS year, CAST(month({_ET}) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE level = 'free') AS free_plays, COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays,
       (COUNT(*) FILTER (WHERE level = 'paid'))
         / NULLIF(COUNT(*) FILTER (WHERE level IN ('free', 'paid')), 0) AS paid_share
FROM {_PLAYS} GROUP BY 1, 2
"""

TOP_ARTISTS_SQL = f"""
SELECT artist, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners FROM {_PLAYS}
WHERE artist IS NOT NULL GROUP BY artist ORDER BY plays DESC, artist LIMIT 20
"""

TOP_SONGS_PER_DAY_SQL = f"""
WITH c AS (SELECT CAST({_ET} AS DATE) AS day, song, artist, COUNT(*) AS plays FROM {_PLAYS}
           WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY day ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TOP_SONGS_BY_LEVEL_SQL = f"""
WITH c AS (SELECT level, song, artist, COUNT(*) AS plays FROM {_PLAYS}
           WHERE song IS NOT NULL AND artist IS NOT NULL AND level IN ('free', 'paid') GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY level ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

USER_FAVORITE_ARTIST_SQL = f"""
WITH c AS (SELECT user_id, artist, COUNT(*) AS artist_plays FROM {_PLAYS}
           WHERE user_id IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY artist_plays DESC, artist) AS rn,
             SUM(artist_plays) OVER (PARTITION BY user_id) AS total_plays FROM c)
SELECT user_id, artist, artist_plays, CAST(total_plays AS BIGINT) AS total_plays, artist_plays / total_plays AS share
FROM r WHERE rn = 1
"""

LISTENING_TIME_PER_USER_SQL = f"""
SELECT user_id, level, COUNT(*) AS plays, COALESCE(SUM(length), 0) AS seconds,
       SUM(length) / NULLIF(COUNT(length), 0) AS avg_seconds
FROM {_PLAYS} WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

SONG_DAILY_TREND_SQL = f"""
WITH c AS (SELECT song, artist, CAST({_ET} AS DATE) AS day, COUNT(*) AS plays FROM {_PLAYS}
           WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3)
SELECT song, artist, day, plays,
       CAST(SUM(plays) OVER (PARTITION BY song, artist ORDER BY day
                             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS plays_7d,
       MIN(day) OVER (PARTITION BY song, artist) AS first_day
FROM c
"""

LATEST_USER_LEVEL_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC, session_id DESC, session_item DESC) AS rn,
                  MIN(ts) OVER (PARTITION BY user_id) AS lo, MAX(ts) OVER (PARTITION BY user_id) AS hi
           FROM activity_log WHERE user_id IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level, make_timestamp(lo * 1000) AS first_seen,
       make_timestamp(hi * 1000) AS last_seen
FROM r WHERE rn = 1
"""
