"""Data-quality checks.

Single checks return their violations as a DataFrame: no rows means pass.
``summarize`` turns the declared checks of many tables into one report. Its rules
on single rows and on the key of a table share one pass over that table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import calendar_gaps
from tidemark.session import deal

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A check of one table: rows where ``failing`` is true, or all rows of ``violations``.

    With ``counted``, each row of ``violations`` stands for as many rows as that column says.
    """

    column: str
    test: str
    severity: str
    failing: Column | None = None
    violations: DataFrame | None = None
    counted: str | None = None


@dataclass(frozen=True)
class TableChecks:
    """The declared checks of one table; a ``key`` must not repeat (error).

    ``dealt_by`` names a column that is the same in all rows of a key. Rows that are stored
    dealt by it are checked where they lie.
    """

    table: str
    rows: DataFrame
    key: tuple[str, ...] = ()
    rules: list[Rule] = field(default_factory=list)
    dealt_by: str | None = None


def required(*columns: str, severity: str = ERROR) -> list[Rule]:
    """Rules that the columns are not null."""
    return [Rule(c, "not_null", severity, failing=F.col(c).isNull()) for c in columns]


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails, so that nothing is published."""


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value occurring more than once, with its count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per tuple occurring more than once; nulls group together."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` has no ``field`` in the parent."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def relationship_by_series(child: DataFrame, col: str, parent: DataFrame, field: str, dealt_by: str | None = None) -> DataFrame:
    """:func:`relationship` for children with many rows for each ``col``: one row per missing value, with its ``count``.

    ``dealt_by`` names a column that is the same in all rows of a ``col``; children that lie dealt by it stay where they are.
    """
    return relationship(child.groupBy(*([dealt_by] if dealt_by else []), col).count(), col, parent, field)


def accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """One row per non-null value outside ``values`` (exact match), with its count."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).groupBy(col).count()


def between(df: DataFrame, col: str, low: float, high: float, scope=None) -> DataFrame:
    """Rows in ``scope`` whose non-null ``col`` lies outside inclusive bounds."""
    c = F.col(col)
    rows = df if scope is None else df.where(scope)
    return rows.where(c.isNotNull() & ((c < low) | (c > high)))


def date_gaps(df: DataFrame, col: str = "price_date") -> DataFrame:
    """Feed-wide jumps of more than one day between consecutive distinct dates."""
    return calendar_gaps(df, col)


def freshness(
    df: DataFrame, col: str, as_of: datetime | str, warn_hours: float = 48.0, error_hours: float = 120.0
) -> DataFrame:
    """Age of the newest date from its midnight to ``as_of``: pass, warn or error.

    One row: ``newest_price_date``, ``age_hours``, ``status``.
    """
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    newest = df.agg(F.max(col).alias("newest_price_date"))
    micros = F.timestamp_diff("MICROSECOND", F.col("newest_price_date").cast("timestamp_ntz"), as_of_ts)
    aged = newest.withColumn("age_hours", micros.cast("double") / 3.6e9)
    return aged.withColumn(
        "status",
        F.when(F.col("age_hours") <= warn_hours, "pass").when(F.col("age_hours") <= error_hours, "warn").otherwise("error"),
    )


def _outcome(table: str, column: str, test: str, severity: str, failures: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(f"{table}.{column}:{test}").alias("check_name"),
        F.lit(severity).alias("severity"),
        F.coalesce(failures, F.lit(0)).cast("long").alias("failures"),
    )


def _one_pass(checks: TableChecks) -> DataFrame | None:
    """Outcomes of the key and the row rules, from one aggregation.

    With a key, rows are first combined per key, so its repeats and the failing rows
    are counted together. A single key column counts only where it is not null; in a
    key of several columns nulls are values like others.
    """
    rules = [r for r in checks.rules if r.failing is not None]
    counts = [F.count_if(r.failing).alias(f"_rule{i}") for i, r in enumerate(rules)]
    outcomes = [_outcome(checks.table, r.column, r.test, r.severity, F.col(f"_rule{i}")) for i, r in enumerate(rules)]
    if checks.key:
        # Key columns stay apart from the table's names, which the rules may use too.
        names = [f"_key{i}" for i in range(len(checks.key))]
        flags = [r.failing.alias(f"_rule{i}") for i, r in enumerate(rules)]
        dealt = [F.col(checks.dealt_by).alias("_dealt_by")] if checks.dealt_by else []
        keyed = checks.rows.select(*[F.col(c).alias(n) for c, n in zip(checks.key, names)], *flags, *dealt)
        if len(names) > 1 and not dealt:
            # Dealt by series alone, the rows of one stay neighbours, and their long keys take little space.
            keyed = deal(keyed, names[0])
        per_key = keyed.groupBy(*names, *(["_dealt_by"] if dealt else [])).agg(
            F.count(F.lit(1)).alias("_copies"), *[F.count_if(f"_rule{i}").alias(f"_rule{i}") for i in range(len(rules))]
        )
        repeated = F.col("_copies") > 1
        if len(names) == 1:
            repeated &= F.col(names[0]).isNotNull()
        totals = per_key.agg(
            F.count_if(repeated).alias("_repeated"), *[F.sum(f"_rule{i}").alias(f"_rule{i}") for i in range(len(rules))]
        )
        test = "unique" if len(names) == 1 else "unique_combination"
        outcomes.append(_outcome(checks.table, ",".join(checks.key), test, ERROR, F.col("_repeated")))
    elif counts:
        totals = checks.rows.agg(*counts)
    else:
        return None
    return totals.select(F.inline(F.array(*outcomes)))


def summarize(tables: list[TableChecks]) -> DataFrame:
    """One row per check: ``table_name``, ``check_name``, ``severity``, ``failures``, ``status``.

    All checks run in one job. ``status`` is ``pass`` without failures,
    else the check's severity.
    """
    parts = []
    for checks in tables:
        parts.append(_one_pass(checks))
        for r in checks.rules:
            if r.violations is not None:
                counted = r.violations.agg((F.sum(r.counted) if r.counted else F.count(F.lit(1))).alias("_n"))
                outcome = _outcome(checks.table, r.column, r.test, r.severity, F.col("_n"))
                parts.append(counted.select(F.inline(F.array(outcome))))
    report = reduce(DataFrame.unionByName, [p for p in parts if p is not None])
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def enforce(report: DataFrame) -> list[dict]:
    """Raise ``QualityGateError`` when any error-severity check failed.

    Returns the failed checks (warnings included) for logging. The report has
    one row per check, so collecting it is bounded.
    """
    failed = [r.asDict() for r in report.where(F.col("status") != "pass").collect()]
    errors = [r for r in failed if r["status"] == ERROR]
    if errors:
        names = ", ".join(f"{r['check_name']} ({r['failures']})" for r in errors)
        raise QualityGateError(f"error-severity checks failed: {names}")
    return failed
