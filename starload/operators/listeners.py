"""Listener analyses over staged lines and the songplays fact.

Unless said otherwise, "plays" are staged ``NextSong`` lines de-duplicated across files (as in a full
refresh) and the day of a line is the UTC date of its event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.columns import epoch_ms_to_timestamp, epoch_ms_utc_date
from starload.operators.reports import top_k_per_group
from starload.operators.sequences import hour_bucket, with_previous
from starload.operators.star import LINE_COLUMNS, PLAY_PAGE, distinct_lines, line_digest, song_plays

LEVELS = ["free", "paid"]  # the two subscription levels tracked by level histories
HISTORY = ["userid", "level", "valid_from", "valid_to", "is_current"]
SEQUENCE_ORDER = ["ts", "sessionid", "iteminsession", "level"]


def refreshed_plays(staged_events: DataFrame) -> DataFrame:
    return distinct_lines(song_plays(staged_events), across_files=True)


def level_lines(staged_events: DataFrame) -> DataFrame:
    """What level histories need of the lines, once each: a repeat has the same level at the same place in the sequence."""
    return staged_events.where(F.col("userid").isNotNull() & F.col("level").isin(LEVELS)).select(
        "userid", "ts", "sessionid", "iteminsession", "level").distinct()


def level_changes(staged_events: DataFrame) -> DataFrame:
    """Each line whose free/paid level differs from the listener's previous such line."""
    seq = with_previous(level_lines(staged_events), ["userid"], SEQUENCE_ORDER, "level", hour_bucket("ts"),
                        "from_level")
    return seq.where(F.col("from_level").isNotNull() & (F.col("from_level") != F.col("level"))).select(
        "userid", F.col("ts").alias("change_ts"), "from_level", F.col("level").alias("to_level"))


def level_history(staged_events: DataFrame) -> DataFrame:
    """Validity intervals of each listener's level: one row per maximal run of equal levels."""
    return history_from_level_lines(level_lines(staged_events))


def merge_level_lines(stored_lines: DataFrame, day_events: DataFrame) -> DataFrame:
    """Add one day's free/paid lines to the stored level lines; lines already stored are not added again,
    so merging the same day twice changes nothing."""
    day = level_lines(day_events)
    fresh = day.join(stored_lines, ["userid", "ts", "sessionid", "iteminsession", "level"], "left_anti")
    return stored_lines.unionByName(fresh)


def history_from_level_lines(lines: DataFrame) -> DataFrame:
    """Validity intervals from stored level lines (the same rule as ``level_history``)."""
    seq = with_previous(lines, ["userid"], SEQUENCE_ORDER, "level", hour_bucket("ts"), "prev_level")
    starts = seq.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))).select(
        *["userid", *SEQUENCE_ORDER], F.col("ts").alias("valid_from"))
    nxt = F.lead("valid_from").over(Window.partitionBy("userid").orderBy(*SEQUENCE_ORDER))
    return starts.withColumn("valid_to", nxt).select("userid", "level", "valid_from", "valid_to",
                                                     F.col("valid_to").isNull().alias("is_current"))


def merge_level_history(history: DataFrame, stored_lines: DataFrame, fresh_lines: DataFrame) -> DataFrame:
    """The stored history after ``fresh_lines``, which ``stored_lines`` holds already, arrived late or on time.

    Only listeners with fresh lines can have other intervals now: theirs are built again from their lines, all
    others are taken over.
    """
    touched = fresh_lines.select("userid").distinct()
    return history.join(touched, "userid", "left_anti").unionByName(history_from_level_lines(stored_lines.join(touched, "userid", "left_semi")))


def compare_histories(now: DataFrame, before: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: size of history ``now``, its current paid rows, rows ``added`` to and ``removed`` from the one
    ``before``, and rows in only one of ``now`` and ``stored``. Repeated rows count, NULL equals NULL."""
    sides = {"n": now, "b": before, "s": stored}
    marked = [df.select(*HISTORY, *[F.lit(int(k == side)).alias(k) for k in sides]) for side, df in sides.items()]
    rows = marked[0].union(marked[1]).union(marked[2]).groupBy(*HISTORY).agg(*[F.sum(k).alias(k) for k in sides])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.agg(
        total(F.col("n")).alias("intervals"), total(F.when(F.col("is_current") & (F.col("level") == "paid"), F.col("n"))).alias("paid_now"),
        total(F.greatest(F.col("n") - F.col("b"), F.lit(0))).alias("added"), total(F.greatest(F.col("b") - F.col("n"), F.lit(0))).alias("removed"),
        total(F.abs(F.col("n") - F.col("s"))).alias("mismatches"))


def _smallest_first(col: str) -> Column:
    """Sort key whose largest value belongs to NULL, then to the smallest text (binary order).

    ``max_by`` with this key prefers NULL, then the smallest value: the bytes are complemented
    (0xFF - b) and terminated by 0xFF, which reverses binary string order.
    """
    c = F.col(col)
    flipped = F.concat(F.unhex(F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")),
                       F.unhex(F.lit("FF")))
    return F.struct(c.isNull().alias("is_null"), flipped.alias("flipped"))


USER_COLUMNS = ["first_name", "last_name", "gender", "level"]


def latest_user_rows(plays: DataFrame) -> DataFrame:
    """Per listener, the attributes of the latest play with its ordering key ``recency``: greatest ts,
    then ds, then iteminsession; remaining ties prefer the smallest level, then the smallest gender
    (NULL first). A partial ``max_by`` per listener, so a heavy listener is reduced map-side. Plays must be
    distinct across files."""
    rows = plays.where(F.col("userid").isNotNull()).select(
        "userid", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender", "level",
        F.struct("ts", "ds", "iteminsession", _smallest_first("level").alias("l"),
                 _smallest_first("gender").alias("g")).alias("recency"))
    best = rows.groupBy("userid").agg(F.max_by(F.struct(*USER_COLUMNS, "recency"), F.col("recency")).alias("u"))
    return best.select("userid", *[f"u.{c}" for c in USER_COLUMNS], "u.recency")


def _identified(plays: DataFrame) -> DataFrame:
    """What the users table needs of each play, and a digest of the whole ``line`` to tell plays apart."""
    return plays.where(F.col("userid").isNotNull()).select(
        "userid", "ts", "iteminsession", "firstname", "lastname", "gender", "level", line_digest(*LINE_COLUMNS).alias("line"), "ds")


def _last_of_each(lines: DataFrame) -> DataFrame:
    last = lines.groupBy("userid").agg(F.max("ts").alias("ts"))
    found = lines.join(last, ["userid", "ts"], "left_semi")
    return found.groupBy(*[c for c in lines.columns if c != "ds"]).agg(F.min("ds").alias("ds"))


def latest_lines(plays: DataFrame) -> DataFrame:
    """Per listener, the distinct plays at the greatest ts, each with the earliest ds that carried it."""
    return _last_of_each(_identified(plays))


def merge_latest_lines(stored: DataFrame, day_plays: DataFrame) -> DataFrame:
    """Bring the stored ``latest_lines`` up to date with a day's plays; ``latest_user_rows`` of them is the
    users table. A line sent again keeps its first ds, so merging a day twice is a no-op."""
    return _last_of_each(stored.unionByName(_identified(day_plays)))


FUNNEL = ["Home", "NextSong", "Upgrade", "Submit Upgrade"]  # pages of the upgrade funnel, in order


def page_funnel(staged_events: DataFrame, steps: list[str] = FUNNEL) -> DataFrame:
    """Listeners reaching each step: step k is the first line of its page after reaching step k-1."""
    lines = staged_events.where(F.col("userid").isNotNull() & F.col("page").isin(steps)).select("userid", "page", "ts")
    reached = lines.where(F.col("page") == steps[0]).groupBy("userid").agg(F.min("ts").alias("t"))
    counts = [reached.agg(F.count(F.lit(1)).alias("listeners")).select(F.lit(1).alias("step"),
                                                                          F.lit(steps[0]).alias("page"), "listeners")]
    for i, page in enumerate(steps[1:], start=2):
        nxt = (lines.where(F.col("page") == page).join(reached, "userid")
               .where(F.col("ts") > F.col("t")).groupBy("userid").agg(F.min("ts").alias("t")))
        counts.append(nxt.agg(F.count(F.lit(1)).alias("listeners")).select(
            F.lit(i).alias("step"), F.lit(page).alias("page"), "listeners"))
        reached = nxt
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(F.col("step").cast("int"), "page", F.col("listeners").cast("long"))


def _iso_week_monday(date_col):
    return F.date_sub(date_col, F.pmod(F.dayofweek(date_col) + 5, F.lit(7)).cast("int"))


def retention_cohorts(staged_events: DataFrame) -> DataFrame:
    """Listeners per cohort week (ISO week of the first play) active in each later week."""
    plays = refreshed_plays(staged_events).where(F.col("userid").isNotNull())
    d = epoch_ms_utc_date("ts")
    weeks = plays.select("userid", _iso_week_monday(d).alias("monday")).distinct()
    cohort = weeks.groupBy("userid").agg(F.min("monday").alias("cohort_monday"))
    joined = weeks.join(cohort, "userid")
    cm = F.col("cohort_monday")
    cohort_week = (F.expr("extract(YEAROFWEEK FROM cohort_monday)") * 100 + F.weekofyear(cm)).cast("int")
    offset = (F.datediff(F.col("monday"), cm) / 7).cast("int")
    return joined.groupBy(cohort_week.alias("cohort_week"), offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("listeners"))


def daily_active_users(staged_events: DataFrame) -> DataFrame:
    """Per event day: lines, distinct logged-in listeners and those of them with a paid line that day."""
    logged = (F.col("auth") == "Logged In") & F.col("userid").isNotNull()
    return staged_events.groupBy(epoch_ms_utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(logged, F.col("userid"))).alias("listeners"),
        F.count_distinct(F.when(logged & (F.col("level") == "paid"), F.col("userid"))).alias("paid_listeners"),
    )


def user_listening_summary(staged_events: DataFrame) -> DataFrame:
    """Per listener: plays, sessions, whole seconds listened, first and last play time."""
    plays = refreshed_plays(staged_events).where(F.col("userid").isNotNull())
    t = epoch_ms_to_timestamp("ts")
    return plays.groupBy("userid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("sessionid").alias("sessions"),
        F.sum("length").cast("long").alias("listening_seconds"),
        F.min(t).alias("first_play"), F.max(t).alias("last_play"),
    )


def session_summary(staged_events: DataFrame) -> DataFrame:
    """Per session: its single listener (else NULL), lines, plays, first/last ts and span in seconds."""
    lines = distinct_lines(staged_events, across_files=True)
    agg = lines.groupBy("sessionid").agg(
        F.count_distinct("userid").alias("__users"), F.max("userid").alias("__uid"),
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    return agg.select(
        "sessionid", F.when(F.col("__users") == 1, F.col("__uid")).alias("userid"), "lines", "plays",
        "first_ts", "last_ts", ((F.col("last_ts") - F.col("first_ts")) / F.lit(1000.0)).alias("span_seconds"))


def user_running_listening(staged_events: DataFrame) -> DataFrame:
    """Per listener and day: seconds listened that day and the running total since the first day.

    Days are aggregated first, so the per-listener window holds one row per active day.
    """
    plays = refreshed_plays(staged_events).where(F.col("userid").isNotNull())
    daily = plays.groupBy("userid", epoch_ms_utc_date("ts").alias("event_date")).agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("day_seconds"))
    w = Window.partitionBy("userid").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_seconds", F.sum("day_seconds").over(w).cast("long"))


def plays_by_hour_weekday(songplays: DataFrame) -> DataFrame:
    """Plays, listeners and matched plays per weekday ('0' Sunday) and hour of start_time."""
    wd = (F.dayofweek("start_time") - 1).cast("string")
    return songplays.groupBy(wd.alias("weekday"), F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners"),
        F.count("songid").alias("matched"))


def plays_rollup_level_gender(staged_events: DataFrame) -> DataFrame:
    """Plays and listeners by (level, gender), per level (grouping 1) and overall (grouping 2)."""
    plays = refreshed_plays(staged_events)
    return plays.rollup("level", "gender").agg(
        (F.grouping("level") + F.grouping("gender")).cast("int").alias("grouping"),
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners"),
    ).select("level", "gender", "grouping", "plays", "listeners")


def top_songs_per_location(songplays: DataFrame, k: int = 3) -> DataFrame:
    """The k most played songs in each listener location, ties by songid."""
    counts = (songplays.where(F.col("songid").isNotNull() & F.col("location").isNotNull())
              .groupBy("location", "songid").agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_k_per_group(counts, ["location"], [F.desc("plays"), F.asc("songid")], k)
    return ranked.select("location", F.col("rank").cast("int"), "songid", "plays")


def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 20) -> DataFrame:
    """The k artists with most matched plays, with distinct listeners and the smallest known name."""
    per = songplays.where(F.col("artistid").isNotNull()).groupBy("artistid").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userid").alias("listeners"))
    top = per.orderBy(F.desc("plays"), F.asc("artistid")).limit(k)
    names = artists.groupBy("artistid").agg(F.min("name").alias("name"))
    ranked = top.join(names, "artistid", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("artistid"))))
    return ranked.select(F.col("rank").cast("int"), "artistid", "name", "plays", "listeners")


def cancellation_users(staged_events: DataFrame) -> DataFrame:
    """Listeners with a 'Cancellation Confirmation': when, at which level, plays before, active days."""
    lines = staged_events.where(F.col("userid").isNotNull()).select("userid", "ts", "page", "level", line_digest(*LINE_COLUMNS).alias("line"))
    cancel = (lines.where(F.col("page") == "Cancellation Confirmation").groupBy("userid").agg(
        F.min_by(F.struct("ts", "level"), F.struct("ts", "level")).alias("c"))
        .select("userid", F.col("c.ts").alias("cancel_ts"), F.col("c.level").alias("level")))
    once = lines.select("userid", "ts", "page", "line").distinct()
    stats = once.join(cancel.select("userid", "cancel_ts"), "userid").groupBy("userid").agg(
        F.count_if((F.col("page") == PLAY_PAGE) & (F.col("ts") < F.col("cancel_ts"))).alias("plays_before"),
        F.count_distinct(epoch_ms_utc_date("ts")).alias("active_days"))
    return cancel.join(stats, "userid").select("userid", "cancel_ts", "level", "plays_before", "active_days")
