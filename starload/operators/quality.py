"""Data-quality gates on the star tables.

Each table gets one aggregate pass that yields its row count and its rule's violation count; the
results form a small report ``(table_name, check_name, observed, passed)``. ``enforce`` raises naming
every failed check. Only the report (a handful of rows) ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOWED_LEVELS = ["free", "paid"]  # subscription levels a users row may hold
ALLOWED_GENDERS = ["F", "M"]  # gender codes a users row may hold


class QualityError(ValueError):
    """Raised when one or more checks fail; the message names each of them with its count, ``rows`` holds the report."""

    def __init__(self, message: str, rows: list = ()):
        super().__init__(message)
        self.rows = list(rows)


@dataclass(frozen=True)
class Rule:
    """A violation predicate on one table: the check passes when no row satisfies it."""

    table: str
    name: str
    violation: Callable[[], Column]


def artist_names() -> Column:
    """name IS NULL ('' is a name)."""
    return F.col("name").isNull()


def play_year(year: int = 2018) -> Callable[[], Column]:
    return lambda: F.year("start_time") != F.lit(year)


def song_duration(lo: int = 1, hi: int = 3000) -> Callable[[], Column]:
    return lambda: ~F.col("duration").between(lo, hi)


def time_week(min_week: int = 44, year: int = 2018) -> Callable[[], Column]:
    return lambda: (F.col("week") < F.lit(min_week)) & (F.col("year") == F.lit(year))


def user_domains(any_invalid: bool = False) -> Callable[[], Column]:
    """Level outside free/paid AND gender outside F/M (``any_invalid=True``: either one)."""

    def pred() -> Column:
        bad_level = ~F.col("level").isin(ALLOWED_LEVELS)
        bad_gender = ~F.col("gender").isin(ALLOWED_GENDERS)
        return (bad_level | bad_gender) if any_invalid else (bad_level & bad_gender)

    return pred


# The rule set of the star schema, one per table.
DEFAULT_RULES = [
    Rule("songplays", "play_year", play_year()),
    Rule("users", "user_domains", user_domains()),
    Rule("songs", "song_duration", song_duration()),
    Rule("artists", "artist_names", artist_names),
    Rule("time", "time_week", time_week()),
]

TABLE_ORDER = ["songplays", "users", "songs", "artists", "time"]


def count_violations(df: DataFrame, violation: Column) -> DataFrame:
    """One row (observed, passed): rows where the predicate is true (NULL counts as not violated)."""
    return df.agg(F.count_if(F.coalesce(violation, F.lit(False))).alias("observed")).select(
        F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed")
    )


def has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and whether it has at least one row."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("observed")).select(
            F.lit(name).alias("table_name"), F.col("observed").cast("long").alias("observed"),
            (F.col("observed") >= 1).alias("passed"),
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def run_checks(tables: Mapping[str, DataFrame], rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Row count and rule checks for each table in one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        own = [r for r in rules if r.table == name]
        for i, r in enumerate(own):
            aggs.append(F.count_if(F.coalesce(r.violation(), F.lit(False))).alias(f"__v{i}"))
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit("has_rows").alias("check_name"), F.col("__rows").alias("observed"),
                         (F.col("__rows") >= 1).alias("passed"))]
        for i, r in enumerate(own):
            rows.append(F.struct(F.lit(r.name).alias("check_name"), F.col(f"__v{i}").alias("observed"),
                                 (F.col(f"__v{i}") == 0).alias("passed")))
        parts.append(wide.select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("c")).select(
            "table_name", "c.check_name", F.col("c.observed").cast("long").alias("observed"), "c.passed"))
    return _union(parts)


def sql_checks(spark: SparkSession, queries: Mapping[str, str], tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL checks: observed is the first cell of the first row as text (NULL for no row);
    a check passes only when a row exists and that cell equals 0.

    The queries may name ``tables``; the session's own views of these names are put back afterwards.
    """
    parts = []
    for name, res in _planned(spark, queries, tables or {}).items():
        first = res.columns[0]
        parts.append(res.limit(1).agg(
            F.first(F.col(first).cast("string"), ignorenulls=False).alias("observed"),
            F.count(F.lit(1)).alias("__n"),
        ).select(
            F.lit(name).alias("check_name"), "observed",
            ((F.col("__n") == 1) & F.coalesce(F.col("observed").try_cast("double") == 0, F.lit(False))).alias("passed"),
        ))
    return _union(parts)


def _planned(spark: SparkSession, queries: Mapping[str, str], tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The queries as DataFrames; planning binds the names in them, so the views can go at once."""
    earlier = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return {name: spark.sql(query) for name, query in queries.items()}
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in earlier.items():
            df.createOrReplaceTempView(name)


def enforce(report: DataFrame) -> list:
    """Collect the (small) report and raise ``QualityError`` naming every failed check."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        def label(r):
            d = r.asDict()
            where = f"{d['table_name']}." if "table_name" in d else ""
            return f"{where}{d.get('check_name', 'has_rows')} (observed {d['observed']})"

        raise QualityError("data quality checks failed: " + ", ".join(label(r) for r in failed), rows)
    return rows


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
