"""Named queries over a folder of source tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds ``log_events.parquet``,
``song_files.parquet``, ``bike_trips.parquet`` and ``stations.parquet``. Jobs that write tables get a
fresh target under the shared checkpoint folder (see ``workspace``) and return what they wrote, read
back. Analyses that only read the star tables compose the same DataFrames in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import approx, audits, graph, listeners, quality, reports, restatements, star, writers
from starload.plans import jobs, releases
from starload.sources.raw import LogSource, SongSource, read_stations, read_trips
from starload.sources import validation
from starload.sources.staging import stage_events, stage_songs
from starload.workspace import fresh_dir, table_path

RUN_DATE = dt.date(2018, 11, 15)  # default run date of the single-day queries
FIRST_DAY = dt.date(2018, 11, 1)
LAST_DAY = dt.date(2018, 11, 30)


def log_source(tables_dir: str) -> LogSource:
    return LogSource(f"{tables_dir.rstrip('/')}/log_events.parquet")


def song_source(tables_dir: str) -> SongSource:
    return SongSource(f"{tables_dir.rstrip('/')}/song_files.parquet")


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_source(tables_dir).read(spark)


def raw_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_source(tables_dir).read(spark)


def staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_events(raw_log(spark, tables_dir))


def staged_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_songs(raw_songs(spark, tables_dir))


def staged_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged song-play lines only. The page filter is applied to the raw column so that it reaches the
    Parquet scan; staging never changes a page name as short as the play page."""
    return stage_events(raw_log(spark, tables_dir).where(F.col("page") == star.PLAY_PAGE))


def refreshed_songplays(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The songplays rows a full refresh writes (plays de-duplicated across files), or some columns of them."""
    return star.songplays(staged_plays(spark, tables_dir), staged_songs(spark, tables_dir), across_files=True, columns=columns)


def daily_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songplays rows daily runs leave: every file's plays de-duplicated within that file."""
    return star.songplays(staged_plays(spark, tables_dir), staged_songs(spark, tables_dir))


def refreshed_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five star tables of a full refresh, composed in memory."""
    ev = staged_plays(spark, tables_dir)
    so = staged_songs(spark, tables_dir)
    fact = star.songplays(ev, so, across_files=True)
    return {
        "songplays": fact,
        "users": star.users(ev),
        "songs": star.songs(so),
        "artists": star.artists(so),
        "time": star.time_dimension(fact),
    }


# ---- staging ---------------------------------------------------------------------------------------

def stage_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every raw log line into the staging table (replacing it) and return its rows."""
    target = fresh_dir(spark, "stage-log")
    return jobs.stage_log(spark, raw_log(spark, tables_dir), target)


def stage_song_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the raw catalogue into the staging table (replacing it) and return its rows."""
    target = fresh_dir(spark, "stage-songs")
    return jobs.stage_catalogue(spark, raw_songs(spark, tables_dir), target)


def stage_log_day(spark: SparkSession, tables_dir: str, ds: dt.date = RUN_DATE) -> DataFrame:
    """Stage only the log file of one run date."""
    target = fresh_dir(spark, "stage-day")
    return jobs.stage_log(spark, log_source(tables_dir).read_day(spark, ds), target)


def stage_events_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the files of 2018-11-01, -02 and -03 one after another, appending each."""
    target = fresh_dir(spark, "stage-append")
    src = log_source(tables_dir)
    for i, day in enumerate([dt.date(2018, 11, 1), dt.date(2018, 11, 2), dt.date(2018, 11, 3)]):
        jobs.stage_log(spark, src.read_day(spark, day), target, append=i > 0)
    return writers.read_table(spark, target, "staging_events")


# ---- star tables -----------------------------------------------------------------------------------

def fact_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays fact rows over all files, each line de-duplicated with its file date."""
    return daily_songplays(spark, tables_dir)


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.users(staged_plays(spark, tables_dir))


def dim_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.songs(staged_songs(spark, tables_dir))


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.artists(staged_songs(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.time_dimension(refreshed_songplays(spark, tables_dir))


# ---- jobs ------------------------------------------------------------------------------------------

def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a full refresh into a fresh target and return the songplays table it wrote."""
    target = fresh_dir(spark, "full-refresh")
    tables = jobs.full_refresh(spark, log_source(tables_dir), song_source(tables_dir), target)
    return tables["songplays"]


def daily_run(spark: SparkSession, tables_dir: str, ds: dt.date = RUN_DATE) -> DataFrame:
    """The daily run of ``ds`` on a target holding the runs of the earlier days of the month.

    The earlier days are loaded with the set-based backfill (which equals running them in order),
    then ``ds`` runs as a scheduled day. Returns the exported lines (none when a check fails).
    """
    target = fresh_dir(spark, "daily")
    exports = table_path(target, "exports")
    logs, cat = log_source(tables_dir), song_source(tables_dir)
    if ds > FIRST_DAY:
        jobs.backfill(spark, logs, cat, target, table_path(target, "backfill_exports"), FIRST_DAY,
                      ds - dt.timedelta(days=1))
    result = jobs.daily_run(spark, logs, cat, target, exports, ds)
    if not result.passed:
        return spark.createDataFrame([], "line_number int, line string")
    return writers.numbered_lines(spark, result.export_folder)


def backfill_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_dir(spark, "backfill")
    return jobs.backfill(spark, log_source(tables_dir), song_source(tables_dir), target,
                         table_path(target, "exports"), FIRST_DAY, LAST_DAY)


def export_backfill_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the report of every passing date of a backfill and list the files with their contents."""
    target = fresh_dir(spark, "backfill-exports")
    jobs.backfill(spark, log_source(tables_dir), song_source(tables_dir), target, f"{target}/exports", FIRST_DAY, LAST_DAY)
    return jobs.exported_files(spark, f"{target}/exports")


def gated_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every date that has a log file behind the quality gate and return all stored check results."""
    target, logs = fresh_dir(spark, "gated-runs"), log_source(tables_dir)
    days = [d for d in logs.days(spark) if FIRST_DAY <= d <= LAST_DAY]
    jobs.gated_runs(spark, logs, song_source(tables_dir), target, f"{target}/exports", days)
    return jobs.check_results(spark, target)


def release_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every date that has a log file as a checked release, and tell what readers see after each."""
    logs = log_source(tables_dir)
    days = [d for d in logs.days(spark) if FIRST_DAY <= d <= LAST_DAY]
    return releases.release_days(spark, logs, song_source(tables_dir), fresh_dir(spark, "releases"), days)


def export_popularity(spark: SparkSession, tables_dir: str, ds: dt.date = RUN_DATE) -> DataFrame:
    """Export the popularity report of a full refresh for ``ds`` and return the written lines."""
    target = fresh_dir(spark, "export")
    tables = jobs.full_refresh(spark, log_source(tables_dir), song_source(tables_dir), target)
    writers.replace_table_as(reports.song_popularity(tables["songplays"], tables["songs"]), target, "songpopularity")
    folder = jobs.export_folder(table_path(target, "exports"), ds)
    writers.export_delimited(writers.read_table(spark, target, "songpopularity"), folder,
                             reports.popularity_order())
    return writers.numbered_lines(spark, folder)


def song_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: ten titles by total listened duration, as the rebuilt table ``songpopularity``."""
    t, target = refreshed_tables(spark, tables_dir), fresh_dir(spark, "song-popularity")
    writers.replace_table_as(reports.song_popularity(t["songplays"], t["songs"]), target, "songpopularity")
    return writers.read_table(spark, target, "songpopularity")


def song_popularity_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.song_popularity_per_day(daily_songplays(spark, tables_dir), dim_songs(spark, tables_dir))


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview(refreshed_songplays(spark, tables_dir), 10)


# ---- loaders ---------------------------------------------------------------------------------------

def _day_fact(spark: SparkSession, tables_dir: str, ds: dt.date) -> DataFrame:
    ev = stage_events(log_source(tables_dir).read_day(spark, ds))
    return star.songplays(ev, staged_songs(spark, tables_dir))


def _day_users(spark: SparkSession, tables_dir: str, ds: dt.date) -> DataFrame:
    return star.users(stage_events(log_source(tables_dir).read_day(spark, ds)))


def load_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the facts of 11-05, 11-06 and 11-05 again to an empty songplays table."""
    target = fresh_dir(spark, "fact-append")
    writers.create_tables(spark, target)
    for day in [dt.date(2018, 11, 5), dt.date(2018, 11, 6), dt.date(2018, 11, 5)]:
        writers.write_table(_day_fact(spark, tables_dir, day), target, "songplays", append=True)
    return writers.read_table(spark, target, "songplays")


def load_fact_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the facts of 11-05, then replace the whole table with those of 11-06."""
    target = fresh_dir(spark, "fact-replace")
    writers.write_table(_day_fact(spark, tables_dir, dt.date(2018, 11, 5)), target, "songplays")
    writers.write_table(_day_fact(spark, tables_dir, dt.date(2018, 11, 6)), target, "songplays")
    return writers.read_table(spark, target, "songplays")


def load_dimension_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_dir(spark, "dim-replace")
    writers.write_table(_day_users(spark, tables_dir, dt.date(2018, 11, 5)), target, "users")
    writers.write_table(_day_users(spark, tables_dir, dt.date(2018, 11, 6)), target, "users")
    return writers.read_table(spark, target, "users")


def load_dimension_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = fresh_dir(spark, "dim-append")
    writers.create_tables(spark, target)
    for day in [dt.date(2018, 11, 5), dt.date(2018, 11, 6)]:
        writers.write_table(_day_users(spark, tables_dir, day), target, "users", append=True)
    return writers.read_table(spark, target, "users")


# ---- quality ---------------------------------------------------------------------------------------

def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten checks over the five refreshed star tables (counts and verdicts, not enforced here)."""
    return quality.run_checks(refreshed_tables(spark, tables_dir))


def check_has_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.has_rows(refreshed_tables(spark, tables_dir))


def check_artist_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_violations(dim_artists(spark, tables_dir), quality.artist_names())


def check_play_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_violations(refreshed_songplays(spark, tables_dir), quality.play_year()())


def check_song_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_violations(dim_songs(spark, tables_dir), quality.song_duration()())


def check_time_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_violations(dim_time(spark, tables_dir), quality.time_week()())


def check_user_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_violations(dim_users(spark, tables_dir), quality.user_domains()())


# User-supplied SQL checks over the star tables (each passes when its first cell is 0).
CUSTOM_CHECKS = {
    "no_null_users": "SELECT COUNT(*) FROM users WHERE userid IS NULL",
    "unmatched_plays": "SELECT COUNT(*) FROM songplays WHERE songid IS NULL",
    "empty_result": "SELECT userid FROM users WHERE 1 = 0",
}


def check_custom_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the SQL checks against the refreshed star tables under their names."""
    return quality.sql_checks(spark, CUSTOM_CHECKS, refreshed_tables(spark, tables_dir))


# ---- bike share ------------------------------------------------------------------------------------

def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, f"{tables_dir.rstrip('/')}/bike_trips.parquet")


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stations(spark, f"{tables_dir.rstrip('/')}/stations.parquet")


# ---- audits ----------------------------------------------------------------------------------------

def log_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.log_file_manifest(raw_log(spark, tables_dir))


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.type_violations(raw_log(spark, tables_dir))


def truncated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.truncated_values({
        "log_events": (raw_log(spark, tables_dir), ["artist", "auth", "firstname", "gender", "lastname", "level",
                                                   "location", "method", "page", "song", "useragent"]),
        "song_files": (raw_songs(spark, tables_dir), ["artist_id", "artist_name", "artist_location", "song_id",
                                                     "title"]),
    })


def late_lines_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_lines_by_lag(raw_log(spark, tables_dir))


def duplicate_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_lines_per_file(raw_log(spark, tables_dir))


def catalogue_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.catalogue_duplicates(raw_songs(spark, tables_dir))


def artist_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.artist_variants(dim_artists(spark, tables_dir))


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.title_collisions(staged_songs(spark, tables_dir))


def unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unmatched_plays(staged_plays(spark, tables_dir), staged_songs(spark, tables_dir))


def repair_unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs meant by plays that miss the catalogue narrowly; combinations without one go to the table ``unresolved``."""
    target = fresh_dir(spark, "repaired-plays")
    writers.replace_table_as(audits.nearest_songs(staged_plays(spark, tables_dir), staged_songs(spark, tables_dir)), target, "unmatched")
    found = writers.read_table(spark, target, "unmatched")
    writers.replace_table_as(found.where("songid is null").select("song", "artist", "length", "plays"), target, "unresolved")
    return found.where("songid is not null")


def songplay_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.songplay_key_collisions(refreshed_songplays(spark, tables_dir))


def fact_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.fact_partition_counts(daily_songplays(spark, tables_dir))


def offline_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of devices that were offline; their session ids are stored as 64-bit numbers."""
    return LogSource(f"{tables_dir.rstrip('/')}/offline_events.parquet", casts={"sessionid": "long"}).read(spark)


def all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines of the log and of devices that were offline."""
    return staged_events(spark, tables_dir).union(stage_events(offline_log(spark, tables_dir)))


def restated_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All published versions of each day's figures: all file dates but the last at once, then the last one twice."""
    target, lines = fresh_dir(spark, "restated"), all_lines(spark, tables_dir)
    days = sorted(r.ds for r in lines.select("ds").distinct().collect())
    for some in (days[:-1], days[-1:], days[-1:]):
        if some:
            restatements.restate(spark, lines, target, some)
    return restatements.figures_with_versions(spark, target)


def users_scd_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the level history, merged date by date, with one built at once after each date."""
    return jobs.reconcile_level_history(spark, all_lines(spark, tables_dir), fresh_dir(spark, "reconciled"))


# ---- listeners -------------------------------------------------------------------------------------

def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.level_changes(staged_events(spark, tables_dir))


def cancellation_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.cancellation_users(staged_events(spark, tables_dir))


def users_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log into a stored level history: all days before the last at once, then the last day,
    then the last day again (a no-op)."""
    target = fresh_dir(spark, "level-history")
    lines_path, hist_path = table_path(target, "level_lines"), table_path(target, "users_level_history")
    src = log_source(tables_dir)
    days = src.days(spark)
    empty = spark.createDataFrame([], "userid int, ts bigint, sessionid int, iteminsession int, level string")
    batches = [days[:-1], days[-1:], days[-1:]]
    current = empty
    for i, days in enumerate(batches):
        merged = listeners.merge_level_lines(current, stage_events(src.read_days(spark, days)))
        out = f"{lines_path}/v{i}"
        merged.write.mode("errorifexists").parquet(out)
        current = spark.read.parquet(out)
        listeners.history_from_level_lines(current).write.mode("overwrite").parquet(hist_path)
    return spark.read.parquet(hist_path).select("userid", "level", "valid_from", "valid_to", "is_current")


def users_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each file's listeners into a users table keyed by userid: all days before the last at
    once, then the last day, then the last day again (a no-op). Between merges each listener's last lines are
    stored."""
    target = fresh_dir(spark, "users-upsert")
    src = log_source(tables_dir)
    days = src.days(spark)
    current = None
    for i, days in enumerate([days[:-1], days[-1:], days[-1:]]):
        plays = stage_events(star.song_plays(src.read_days(spark, days)))
        merged = listeners.latest_lines(plays) if current is None else listeners.merge_latest_lines(current, plays)
        out = table_path(target, f"latest_lines_v{i}")
        merged.write.mode("errorifexists").parquet(out)
        current = spark.read.parquet(out)
    return listeners.latest_user_rows(current).select("userid", *listeners.USER_COLUMNS)


def page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.page_funnel(staged_events(spark, tables_dir))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.retention_cohorts(staged_plays(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.daily_active_users(staged_events(spark, tables_dir))


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.user_listening_summary(staged_plays(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.session_summary(staged_events(spark, tables_dir))


def user_running_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.user_running_listening(staged_plays(spark, tables_dir))


def plays_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.plays_by_hour_weekday(refreshed_songplays(spark, tables_dir))


def plays_rollup_level_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.plays_rollup_level_gender(staged_plays(spark, tables_dir))


def top_songs_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.top_songs_per_location(refreshed_songplays(spark, tables_dir))


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.top_artists(refreshed_songplays(spark, tables_dir), dim_artists(spark, tables_dir))


# ---- approximate, sampled, graph and learned -------------------------------------------------------

def approx_daily_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_listeners(raw_log(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(raw_log(spark, tables_dir))


def approx_heavy_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_titles(raw_log(spark, tables_dir))


def sample_plays_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sample_plays_per_file(raw_log(spark, tables_dir))


def co_listened_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.co_listened_pairs(refreshed_songplays(spark, tables_dir, ["sessionid", "songid"]))


def artist_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.artist_rank(refreshed_songplays(spark, tables_dir, ["sessionid", "artistid"]))


def artist_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.artist_components(refreshed_songplays(spark, tables_dir, ["sessionid", "artistid"]))
