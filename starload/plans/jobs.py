"""Pipeline jobs: full refresh, one daily run, and a set-based backfill of daily runs.

Each job reads the raw sources, writes Parquet tables under a ``target`` folder and returns what a
caller inspects. Staging is written once and read back, so JSON (or raw rows) are parsed once per run
and the lineage is cut before the fact build.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import calendar_parts, guard_not_null
from starload.operators import listeners, quality, reports, star, writers
from starload.sources.raw import LogSource, SongSource
from starload.sources.staging import stage_events, stage_songs
from starload.sources.validation import enforce_types, type_violations
from starload.schemas import STAR_TABLES

STAR = ["songplays", "users", "songs", "artists", "time"]
DS = T.StructField("ds", T.DateType())
CHECK_RESULTS = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check_name", T.StringType()),
    T.StructField("observed", T.LongType()), T.StructField("passed", T.BooleanType()), DS])


def stage_log(spark: SparkSession, raw: DataFrame, target: str, append: bool = False, strict: bool = False) -> DataFrame:
    """Stage raw log lines into ``staging_events`` (replacing it, or appending) and return the table.

    With ``strict``, lines without a session or time, which the fact table needs, fail the load too, and the
    error names every file that has bad values.
    """
    staged = stage_events(raw)
    if strict:
        for column in ("sessionid", "ts"):
            staged = staged.where(guard_not_null(column, column, "a log line").isNotNull())
    try:
        writers.write_table(staged, target, "staging_events", append=append)
    except PySparkException:
        if strict:
            enforce_types(type_violations(raw))  # only a failed load reads the lines again, to name the files
        raise
    return writers.read_table(spark, target, "staging_events")


def stage_catalogue(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Stage the raw catalogue into ``staging_songs``, replacing it, and return the table."""
    writers.write_table(stage_songs(raw), target, "staging_songs")
    return writers.read_table(spark, target, "staging_songs")


def gate(spark: SparkSession, report: DataFrame, target: str, name: str = "quality_report") -> DataFrame:
    """Store a report of checks as a table, then fail with ``QualityError`` naming every failed check.

    What must not run on bad tables comes after this call. Returns the stored report when all checks pass.
    """
    writers.replace_table_as(report, target, name)
    stored = writers.read_table(spark, target, name)
    quality.enforce(stored)
    return stored


def star_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return {name: writers.read_table(spark, target, name) for name in STAR}


def load_catalogue(spark: SparkSession, catalogue: SongSource, target: str) -> DataFrame:
    """Stage the whole catalogue and rebuild the dimensions that come from it."""
    songs_raw = stage_catalogue(spark, catalogue.read(spark), target)
    writers.write_table(star.songs(songs_raw), target, "songs")
    writers.write_table(star.artists(songs_raw), target, "artists")
    return songs_raw


def rebuild_time(spark: SparkSession, target: str, days: list[dt.date] | None = None) -> None:
    """Rebuild ``time`` from the fact table: all of it, or only the rows of some file dates."""
    fact = writers.read_table(spark, target, "songplays")
    schema = T.StructType([*STAR_TABLES["time"].fields, DS])
    if days is None:
        writers.write_table(fact.select("start_time", *calendar_parts("start_time"), "ds"), target, "time", schema=schema)
    else:
        rows = fact.where(F.col("ds").isin(days)).select("start_time", *calendar_parts("start_time"), "ds")
        writers.replace_partitions(rows, target, "time", schema, days)


def full_refresh(spark: SparkSession, logs: LogSource, catalogue: SongSource, target: str) -> dict[str, DataFrame]:
    """Restage everything and replace the fact and the four dimensions; no checks, no report.

    Plays repeated across files count once and keep the earliest file date.
    """
    events = stage_log(spark, logs.read(spark), target, strict=True)
    songs_raw = load_catalogue(spark, catalogue, target)
    writers.write_table(star.songplays(events, songs_raw, across_files=True, by_day=True), target, "songplays", placed=True)
    writers.write_table(star.users(events), target, "users")
    rebuild_time(spark, target)
    return star_tables(spark, target)


def load_day(spark: SparkSession, logs: LogSource, target: str, ds: dt.date) -> dict[str, DataFrame]:
    """Stage one day's file and replace what the tables hold of it; the catalogue must be loaded.

    ``users`` then holds that day's listeners only. Loading a day again gives the same tables.
    """
    events = stage_log(spark, logs.read_day(spark, ds), target, strict=True)
    writers.replace_partition(star.songplays(events, writers.read_table(spark, target, "staging_songs")), target, "songplays", ds)
    writers.write_table(star.users(events), target, "users")
    rebuild_time(spark, target, [ds])
    return star_tables(spark, target)


def publish_report(spark: SparkSession, target: str, exports: str, ds: dt.date) -> str:
    """Rank titles over the whole fact table, replace the report table and export it for ``ds``."""
    tables = star_tables(spark, target)
    writers.replace_table_as(reports.song_popularity(tables["songplays"], tables["songs"]), target, "songpopularity")
    folder = export_folder(exports, ds)
    staged = f"{exports.rstrip('/')}/_staged-{uuid.uuid4().hex[:12]}"
    writers.export_delimited(writers.read_table(spark, target, "songpopularity"), staged, reports.popularity_order())
    writers.put_folder(spark, staged, folder)
    return folder


@dataclass
class DailyResult:
    ds: dt.date
    report: list  # rows of the quality report
    passed: bool
    export_folder: str | None


def export_folder(exports: str, ds: dt.date) -> str:
    return f"{exports.rstrip('/')}/songpopularity_{ds.isoformat()}"


def check_run(spark: SparkSession, tables: dict[str, DataFrame], target: str, ds: dt.date,
              rules: list[quality.Rule] = quality.DEFAULT_RULES) -> list:
    """Check the tables of one run, store the results in ``check_results`` under its date, then raise if any check failed."""
    report = quality.run_checks(tables, rules).withColumn("ds", F.lit(ds))
    writers.replace_partition(report, target, "check_results", ds, CHECK_RESULTS)
    return quality.enforce(writers.read_table(spark, target, "check_results", CHECK_RESULTS).where(F.col("ds") == F.lit(ds)))


def gated_run(
    spark: SparkSession,
    logs: LogSource,
    target: str,
    exports: str,
    ds: dt.date,
    rules: list[quality.Rule] = quality.DEFAULT_RULES,
) -> DailyResult:
    """Load one day and publish its report only if all checks pass; the catalogue must be loaded.

    The checks' results are stored in ``check_results`` under the run's date before they are judged. A failed check
    ends the run with ``QualityError``, which names every one of them; report table and exports stay as they were.
    """
    rows = check_run(spark, load_day(spark, logs, target, ds), target, ds, rules)
    return DailyResult(ds, rows, True, publish_report(spark, target, exports, ds))


def gated_runs(
    spark: SparkSession, logs: LogSource, catalogue: SongSource, target: str, exports: str, days: list[dt.date]
) -> dict[dt.date, quality.QualityError]:
    """Run days one after another; a day that fails its checks doesn't keep the next one from running.

    Returns the error of each failed day. Any other error ends the whole job. The catalogue is read once.
    """
    load_catalogue(spark, catalogue, target)
    failed = {}
    for ds in days:
        try:
            gated_run(spark, logs, target, exports, ds)
        except quality.QualityError as error:
            failed[ds] = error
    return failed


def check_results(spark: SparkSession, target: str) -> DataFrame:
    """All stored results of gated runs, and whether the run of their date was ``published``."""
    found = writers.read_table(spark, target, "check_results", CHECK_RESULTS)
    verdict = found.groupBy("ds").agg(F.bool_and("passed").alias("published"))
    return found.join(verdict, "ds").select("ds", "table_name", "check_name", "observed", "passed", "published")


def daily_run(
    spark: SparkSession,
    logs: LogSource,
    catalogue: SongSource,
    target: str,
    exports: str,
    ds: dt.date,
    rules: list[quality.Rule] = quality.DEFAULT_RULES,
) -> DailyResult:
    """One scheduled day: reload the catalogue, then run ``ds`` behind the quality gate.

    Re-running a day gives the same tables and export. For callers that only want to know, a failed check is
    recorded in the result instead of raised; it blocks the report and the export all the same.
    """
    load_catalogue(spark, catalogue, target)
    try:
        return gated_run(spark, logs, target, exports, ds, rules)
    except quality.QualityError as error:
        return DailyResult(ds, error.rows, False, None)


def reconcile_level_history(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """Merge every date's lines into a stored level history, in date order, and check it after each date.

    Keeps the level lines, each under its first date, and the history in ``target``. Per date: the size of the history
    built at once from all lines so far, what changed in it, and its differences from the stored one (none).
    """
    lines_type = T.StructType([T.StructField(c, k) for c, k in (
        ("userid", T.IntegerType()), ("ts", T.LongType()), ("sessionid", T.IntegerType()), ("iteminsession", T.IntegerType()), ("level", T.StringType()))] + [DS])
    by_date = staged.where(F.col("userid").isNotNull() & F.col("level").isin(listeners.LEVELS)) \
        .groupBy(lines_type.names[:-1]).agg(F.min("ds").alias("ds"))  # a line sent again changes no history
    writers.replace_partitions(by_date, target, "level_lines", lines_type)
    lines = writers.read_table(spark, target, "level_lines", lines_type)
    days = sorted(r.ds for r in staged.select("ds").distinct().collect())
    until = lambda day: lines.where(F.col("ds") <= F.lit(day)).drop("ds")
    nothing = listeners.history_from_level_lines(lines.limit(0).drop("ds"))
    writers.replace_table_as(nothing, target, "level_history")
    results, before = [], nothing
    for day in days:
        merged = listeners.merge_level_history(writers.read_table(spark, target, "level_history"), until(day), lines.where(F.col("ds") == F.lit(day)))
        writers.replace_table_as(merged, target, "level_history")
        writers.replace_table_as(listeners.history_from_level_lines(until(day)), target, "level_history_at_once")
        now = writers.read_table(spark, target, "level_history_at_once")  # built once, though the next date needs it too
        row = listeners.compare_histories(now, before, writers.read_table(spark, target, "level_history")).first()
        results.append((day, *row))
        before = now
    return spark.createDataFrame(results, "ds date, intervals long, paid_now long, added long, removed long, mismatches long")


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def backfill(
    spark: SparkSession,
    logs: LogSource,
    catalogue: SongSource,
    target: str,
    exports: str,
    start: dt.date,
    end: dt.date,
    k: int = 10,
) -> DataFrame:
    """The reports of daily runs ``start..end`` in order, computed as one set-based job.

    Returns ``(ds, rank, title, total_duration)`` for the days whose checks pass. Leaves ``songplays``
    with one partition per date, ``users`` with the last date's listeners, the catalogue dimensions and
    ``time``, and writes one export folder per passing date. Repeated over the same range, it also takes back what
    the new files no longer give: partitions of dates without plays and exports of dates that fail.

    Plan: fact rows of every file (each file de-duplicated by itself) are written once; titles are
    totalled per (day, title) after pre-aggregating plays per (day, song); see ``cumulative_top_titles``.
    Per-day checks are running sums of per-day counts. The catalogue is taken as fixed over the range.
    """
    days = _days(start, end)
    events = stage_log(spark, logs.read_days(spark, days), target, strict=True)
    songs_raw = load_catalogue(spark, catalogue, target)
    writers.replace_partitions(star.songplays(events, songs_raw, by_day=True), target, "songplays", days=days, placed=True)
    writers.write_table(star.users(events.where(F.col("ds") == F.lit(days[-1]))), target, "users")
    rebuild_time(spark, target, days)

    fact = writers.read_table(spark, target, "songplays").where(F.col("ds") <= F.lit(end))
    songs_t = writers.read_table(spark, target, "songs")
    ok_days = [r.ds for r in passing_days(spark, fact, events, songs_t, writers.read_table(spark, target, "artists"), start, end).collect()]
    ranked = cumulative_top_titles(fact, songs_t, start, end, k)
    writers.replace_table_as(ranked.where(F.col("ds").isin(ok_days)), target, "backfill_report")
    saved = writers.read_table(spark, target, "backfill_report")
    export_reports(saved, exports, ok_days, [d for d in days if d not in ok_days])
    return saved


def cumulative_top_titles(fact: DataFrame, songs: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    """For each day D in start..end, the top k titles by total duration over fact partitions <= D."""
    return top_titles(title_days(fact, songs), start, end, k)


def title_days(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Duration played per file date and title: ``ds``, ``title``, ``day_total``."""
    rounded = F.round(F.col("duration"), 2)
    per_song = (fact.where(F.col("songid").isNotNull())
                .groupBy("ds", "songid").agg(F.count(F.lit(1)).alias("plays")))
    return (per_song.join(songs.select("songid", "title", "duration"), "songid")
            .groupBy("ds", "title")
            .agg(F.sum(F.col("plays").cast("decimal(20,0)") * rounded).alias("day_total")))


def top_titles(daily: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    """For each day D in start..end, the top k titles by the sum of their day totals up to D.

    Totals never fall, so a title that is among the top k on some day was so already on the day its total last
    changed. It is enough to rank each day's changed titles, carry their k best forward until they change again,
    and rank these once more: at most k rows per day, not one per title. Titles without any known duration rank
    first and are all kept, because they may drop out again.
    """
    result_type = T.DecimalType(29, 0)
    by_title = Window.partitionBy("title").orderBy("ds")
    running = (daily
               .withColumn("total_duration", F.sum("day_total").over(by_title.rowsBetween(Window.unboundedPreceding, 0)).cast(result_type))
               .withColumn("next_ds", F.lead("ds").over(by_title)))
    order = [F.desc_nulls_first("total_duration"), F.asc("title")]
    changed = reports.top_k_per_group(running.where("total_duration is not null"), ["ds"], order, k).drop("rank")
    changed = changed.union(running.where("total_duration is null"))
    first_day = F.greatest(F.col("ds"), F.lit(start))
    last_day = F.coalesce(F.date_sub(F.col("next_ds"), 1), F.lit(end))
    spread = changed.where(last_day >= first_day).select("title", "total_duration", F.explode(F.sequence(first_day, last_day)).alias("ds"))
    ranked = reports.top_k_per_group(spread, ["ds"], order, k)
    return ranked.select("ds", F.col("rank").cast("int").alias("rank"), "title", "total_duration")


def passing_days(
    spark: SparkSession,
    fact: DataFrame,
    events: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    start: dt.date,
    end: dt.date,
    rules: list[quality.Rule] = quality.DEFAULT_RULES,
) -> DataFrame:
    """Dates in start..end on which every check of a daily run passes.

    songplays and time hold all partitions up to D (time has the same rows as songplays), users holds
    D's listeners only, songs and artists are fixed.
    """
    rule = {r.table: r.violation for r in rules}
    timed = fact.select("ds", "start_time", *calendar_parts("start_time"))
    per_day_fact = timed.groupBy(F.greatest("ds", F.lit(start)).alias("ds")).agg(  # earlier partitions count from the first day on
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.coalesce(rule["songplays"](), F.lit(False))).alias("fact_bad"),
        F.count_if(F.coalesce(rule["time"](), F.lit(False))).alias("time_bad"),
    )
    users_d = (star.song_plays(events)
               .select("ds", "userid", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"),
                       "gender", "level").distinct())
    per_day_users = users_d.groupBy("ds").agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.count_if(F.coalesce(rule["users"](), F.lit(False))).alias("user_bad"),
    )
    fixed = [r for r in quality.run_checks({"songs": songs, "artists": artists}, rules).collect()]
    fixed_ok = all(r["passed"] for r in fixed)
    calendar = spark.createDataFrame([(d,) for d in _days(start, end)], "ds date")
    w = Window.orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    daily = (calendar.join(per_day_fact, "ds", "left").join(per_day_users, "ds", "left").na.fill(0)
             .withColumn("fact_rows", F.sum("fact_rows").over(w))
             .withColumn("fact_bad", F.sum("fact_bad").over(w))
             .withColumn("time_bad", F.sum("time_bad").over(w)))
    ok = ((F.col("fact_rows") >= 1) & (F.col("fact_bad") == 0) & (F.col("time_bad") == 0)
          & (F.col("user_rows") >= 1) & (F.col("user_bad") == 0) & F.lit(fixed_ok))
    return daily.where(ok).select("ds")


def export_reports(report: DataFrame, exports: str, days: list[dt.date], failed: list[dt.date] = ()) -> None:
    """Export ``report(ds, rank, title, total_duration)`` like daily runs of ``days`` do, in one job.

    Exports that earlier runs left for ``failed`` dates are set aside; those of other dates stay.
    """
    value = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit("|"), F.coalesce(F.col("total_duration").cast("string"), F.lit("")))
    writers.export_by_date(report.select("ds", "rank", value.alias("value")), {d: export_folder(exports, d) for d in days},
                           [export_folder(exports, d) for d in failed])


def exported_files(spark: SparkSession, exports: str) -> DataFrame:
    """The exported files: ``folder``, ``content`` and ``size_bytes``; marker and replaced files don't count."""
    files = spark.read.format("binaryFile").load(f"{exports.rstrip('/')}/songpopularity_*")
    return files.select(F.element_at(F.split("path", "/"), -2).alias("folder"), F.decode("content", "UTF-8").alias("content"),
                        F.col("length").alias("size_bytes"))
