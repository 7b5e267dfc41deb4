"""Checks on raw inputs before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.schemas import STRING_WIDTH

INT_MAX = 2147483647


def type_violations(raw_log: DataFrame) -> DataFrame:
    """Per log file: lines and the number of values that cannot convert to the staging types.

    ``bad_userid`` counts ids that are neither NULL, '' nor 1-10 decimal digits within INT range;
    ``bad_sessionid`` and ``bad_ts`` count NULLs in columns that the fact table needs.
    """
    uid = F.col("userid")
    digits = uid.rlike(r"^[0-9]{1,10}\z")
    fits = uid.try_cast("long") <= F.lit(INT_MAX)
    good = uid.isNull() | (uid == "") | (digits & fits)
    return raw_log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~good).alias("bad_userid"),
        F.count_if(F.col("sessionid").isNull()).alias("bad_sessionid"),
        F.count_if(F.col("ts").isNull()).alias("bad_ts"),
    )


def enforce_types(report: DataFrame) -> None:
    """Raise naming every file with a bad value (the report has one small row per file)."""
    bad = report.where((F.col("bad_userid") > 0) | (F.col("bad_sessionid") > 0) | (F.col("bad_ts") > 0)).collect()
    if bad:
        detail = ", ".join(
            f"{r['source_file']} (userid {r['bad_userid']}, sessionid {r['bad_sessionid']}, ts {r['bad_ts']})" for r in bad
        )
        raise ValueError(f"raw log values do not convert: {detail}")


def truncated_values(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], width: int = STRING_WIDTH) -> DataFrame:
    """Per table and string column: values longer than ``width`` bytes, and the largest byte length.

    One aggregate pass per table; the per-column results are unpivoted with ``stack``.
    """
    parts = []
    for name, (df, columns) in tables.items():
        aggs = []
        for c in columns:
            n = F.octet_length(F.col(c))
            aggs += [F.count_if(n > width).alias(f"t_{c}"), F.max(n).cast("int").alias(f"m_{c}")]
        wide = df.agg(*aggs)
        stack = "stack({}, {}) as (column_name, truncated, max_bytes)".format(
            len(columns), ", ".join(f"'{c}', `t_{c}`, `m_{c}`" for c in columns)
        )
        parts.append(wide.selectExpr(f"'{name}' as table_name", stack))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
