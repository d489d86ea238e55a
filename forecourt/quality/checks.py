"""Data checks: each returns the violating rows, and a runner that counts them.

A check passes when it has no violations. Its severity decides what a
failure means: ``warn`` reports, ``error`` blocks publishing.

Row-level checks also carry a fold expression, so the runner computes every
such check of one table in a single aggregate instead of one scan per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"
PHONE_PATTERN = "^[0-9]{10}\\z"


@dataclass
class Check:
    """One data check over one model.

    ``violations`` is the DataFrame of failing rows (or failing values for
    grouped checks). When ``fold`` is set, the failure count equals
    ``model.agg(fold)`` and the runner folds it with the table's other checks.
    """

    name: str
    table: str
    severity: str
    violations: DataFrame
    model: DataFrame | None = None
    fold: Column | None = None
    kind: str = field(default="rows")

    def with_severity(self, severity: str) -> Check:
        return Check(self.name, self.table, severity, self.violations, self.model, self.fold, self.kind)


def _scope(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def _cond(where: Column | str | None) -> Column:
    if where is None:
        return F.lit(True)
    return F.expr(where) if isinstance(where, str) else where


def check_not_null(df: DataFrame, col: str, table: str, severity: str = ERROR, where=None) -> Check:
    """Rows where the column is NULL."""
    pred = F.col(col).isNull()
    return Check(f"not_null_{table}_{col}", table, severity, _scope(df, where).where(pred), df,
                 F.count_if(_cond(where) & pred))


def check_unique(df: DataFrame, col: str, table: str, severity: str = ERROR, where=None) -> Check:
    """One violation per non-NULL value that occurs more than once."""
    v = (_scope(df, where).where(F.col(col).isNotNull()).groupBy(col)
         .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))
    return Check(f"unique_{table}_{col}", table, severity, v, kind="grouped")


def check_relationships(
    df: DataFrame, col: str, parent: DataFrame, field_name: str, table: str, parent_table: str,
    severity: str = ERROR, where=None,
) -> Check:
    """Child rows whose non-NULL key has no parent."""
    keys = parent.select(F.col(field_name).alias("__parent_key"))
    child = _scope(df, where).where(F.col(col).isNotNull())
    v = child.join(keys, child[col] == keys["__parent_key"], "left_anti")
    return Check(f"relationships_{table}_{col}__{parent_table}", table, severity, v)


def check_accepted_values(
    df: DataFrame, col: str, values: Sequence, table: str, severity: str = ERROR, where=None
) -> Check:
    """One violation per distinct non-NULL value outside ``values``."""
    bad = ~F.col(col).isin(*values)
    v = _scope(df, where).where(bad).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
    return Check(f"accepted_values_{table}_{col}", table, severity, v, df,
                 F.count_distinct(F.when(_cond(where) & bad, F.col(col))), kind="grouped")


def check_positive_value(df: DataFrame, col: str, table: str, severity: str = ERROR, where=None) -> Check:
    """Rows where the column is zero or negative; NULL passes."""
    pred = F.col(col) <= 0
    return Check(f"positive_value_{table}_{col}", table, severity, _scope(df, where).where(pred), df,
                 F.count_if(_cond(where) & pred))


def check_valid_phone_format(df: DataFrame, col: str, table: str, severity: str = ERROR, where=None) -> Check:
    """Non-NULL values that are not exactly ten digits."""
    pred = F.col(col).isNotNull() & ~F.col(col).rlike(PHONE_PATTERN)
    return Check(f"valid_phone_format_{table}_{col}", table, severity, _scope(df, where).where(pred), df,
                 F.count_if(_cond(where) & pred))


def future_predicate(col: str, as_of: date) -> Column:
    """Later than midnight at the start of ``as_of``."""
    midnight = F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")
    return F.col(col).cast("timestamp_ntz") > midnight


def check_no_future_date(df: DataFrame, col: str, as_of: date, table: str, severity: str = ERROR,
                         where=None) -> Check:
    """Rows dated after midnight at the start of ``as_of``."""
    pred = future_predicate(col, as_of)
    return Check(f"no_future_date_{table}_{col}", table, severity, _scope(df, where).where(pred), df,
                 F.count_if(_cond(where) & pred))


def scoped_check(check_fn, df: DataFrame, *args, where, **kwargs) -> Check:
    """Run a check only on the rows matching ``where``."""
    return check_fn(df, *args, where=where, **kwargs)


def custom_check(name: str, table: str, violations: DataFrame, severity: str = ERROR) -> Check:
    """A check defined directly by its violating rows."""
    return Check(name, table, severity, violations)


def status_column(failures: Column, severity: Column) -> Column:
    """pass when there are no failures, else the check's severity."""
    return F.when(failures == 0, F.lit("pass")).otherwise(severity)


def run_checks(checks: Iterable[Check]) -> DataFrame:
    """One report row per check: table, check name, severity, failures and status.

    Row-level checks of one model become one aggregate; every other check is
    a count over its violations. All counts are unioned into one query, so
    only the small report ever reaches the Spark driver.
    """
    checks = list(checks)
    order = {c.name: i for i, c in enumerate(checks)}
    parts: list[DataFrame] = []
    folded: dict[int, list[Check]] = {}
    models: dict[int, DataFrame] = {}
    for c in checks:
        if c.fold is not None and c.model is not None:
            folded.setdefault(id(c.model), []).append(c)
            models[id(c.model)] = c.model
        else:
            parts.append(c.violations.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"),
                F.lit(c.severity).alias("severity"), F.col("failures").cast("long").alias("failures"),
            ))
    for key, group in folded.items():
        agg = models[key].agg(*[c.fold.alias(f"f{i}") for i, c in enumerate(group)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c.table).alias("table_name"), F.lit(c.name).alias("check_name"),
                     F.lit(c.severity).alias("severity"), F.col(f"f{i}").cast("long").alias("failures"))
            for i, c in enumerate(group)
        ])).alias("r")
        parts.append(agg.select(stack).select("r.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    order_col = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return report.select(
        "table_name", "check_name", "severity", "failures",
        status_column(F.col("failures"), F.col("severity")).alias("status"),
        order_col[F.col("check_name")].alias("check_order"),
    )


def summarize(report: DataFrame) -> DataFrame:
    """Number of checks per status."""
    return report.groupBy("status").agg(F.count(F.lit(1)).alias("checks"))
