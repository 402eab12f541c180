"""Data quality checks, reconciliations and the cross-layer audit.

Checks return DataFrames; only ``audit_summary`` (and the refresh gates
built on it) raises. Each table's readiness, NULL and rule checks run as one
fused aggregate, so an audit scans a table once for all of them plus once
per grain check, and every global figure is a one-row aggregate rather than
a collected value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.operators.aggregate import ADDITIVE_MEASURES

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
MONEY_TOTAL = "decimal(38,4)"
AUDIT_COLUMNS = ("layer", "table_name", "check_name", "status", "observed", "details")


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Violation count per named rule, in one scan; zero counts included.

    A rule counts the rows where its violation predicate is true, so a NULL
    operand passes unless the rule tests for NULL.
    """
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    return counts.unpivot([], list(rules), "rule_name", "violations")


def check_required_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Required column names missing from ``df`` (schema only, no Spark job)."""
    present = set(df.columns)
    return [c for c in cols if c not in present]


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count per column, in one scan; a missing column is reported as -1."""
    present = set(df.columns)
    exprs = [F.count_if(F.col(c).isNull()).alias(c) if c in present else F.lit(-1).cast("bigint").alias(c)
             for c in cols]
    return df.agg(*exprs).unpivot([], list(cols), "column_name", "null_count")


def check_grain(df: DataFrame, keys: Sequence[str], severity: str = FAIL) -> DataFrame:
    """Duplicate key groups and surplus rows; status PASS or ``severity``."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    agg = groups.agg(F.count(F.lit(1)).alias("duplicate_groups"),
                     F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus_rows"))
    return agg.select("duplicate_groups", "surplus_rows",
                      F.when(F.col("duplicate_groups") == 0, PASS).otherwise(severity).alias("status"))


def reconcile_row_counts(lines: DataFrame, fact: DataFrame, orders: DataFrame,
                         integrated: DataFrame) -> DataFrame:
    """Fact rows against deduplicated lines with a product, and integrated rows
    against distinct order ids in the cleaned headers."""
    line_stats = lines.agg(
        F.count_if(F.col("product_id").isNotNull()).alias("source_rows"),
        F.count_if(F.col("product_id").isNull()).alias("excluded_rows"),
        F.count(F.lit(1)).alias("all_rows"))
    fact_rows = fact.select(F.count(F.lit(1))).scalar()
    first = line_stats.select(
        F.lit("fact_vs_lines").alias("check_name"), "source_rows", fact_rows.alias("target_rows"),
        "excluded_rows",
        F.coalesce(F.try_divide(F.col("excluded_rows").cast("double"), F.col("all_rows").cast("double")),
                   F.lit(0.0)).alias("excluded_share"))
    order_ids = orders.agg(F.count_distinct("order_id").alias("source_rows"))
    integrated_rows = integrated.select(F.count(F.lit(1))).scalar()
    second = order_ids.select(
        F.lit("integrated_vs_orders").alias("check_name"), "source_rows", integrated_rows.alias("target_rows"),
        F.lit(0).cast("bigint").alias("excluded_rows"), F.lit(0.0).alias("excluded_share"))
    out = first.unionByName(second)
    return out.withColumn("status", F.when(F.col("source_rows") == F.col("target_rows"), PASS).otherwise(FAIL))


def check_fact_orphans(fact: DataFrame) -> DataFrame:
    """Fact rows whose product name, channel name, calendar year or salesperson is NULL."""
    rules = {
        "product_name_null": F.col("product_name").isNull(),
        "channel_name_null": F.col("channel_name").isNull(),
        "year_null": F.col("year").isNull(),
        "salesperson_null": F.col("salesperson_id").isNull(),
    }
    out = check_rules(fact, rules).withColumnRenamed("rule_name", "check_name")
    return out.withColumn("status", F.when(F.col("violations") == 0, PASS).otherwise(FAIL))


def _totals(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    agg = df.agg(*[F.coalesce(F.sum(expr).cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL)).alias(name)
                   for name, expr in measures.items()])
    return agg.unpivot([], list(measures), "measure", "total")


def reconcile_measures(comparison: str, source: DataFrame, target: DataFrame,
                       source_measures: Mapping[str, Column], target_measures: Mapping[str, Column] | None = None,
                       tol: float = 0.01) -> DataFrame:
    """Grand totals of each measure in two layers; PASS when within ``tol``.

    A NULL total counts as 0. Both sides are one-row aggregates unpivoted to
    one row per measure and joined on the measure name.
    """
    target_measures = target_measures or {m: F.col(m) for m in source_measures}
    s = _totals(source, source_measures).withColumnRenamed("total", "source_total")
    t = _totals(target, target_measures).withColumnRenamed("total", "target_total")
    out = s.join(t, on="measure", how="inner")
    diff = F.abs(F.col("source_total") - F.col("target_total")).cast(MONEY_TOTAL)
    return out.select(
        F.lit(comparison).alias("comparison"), "measure", "source_total", "target_total", diff.alias("difference"),
        F.when(diff <= F.lit(tol), PASS).otherwise(FAIL).alias("status"))


def line_measures() -> dict[str, Column]:
    """The six measures recomputed from deduplicated order lines."""
    q = F.col("quantity")
    return {
        "quantity_sold": q,
        "gross_sales_amount": q * F.col("unit_list_price"),
        "net_sales_amount": q * F.col("unit_sale_price"),
        "total_cost_amount": q * F.col("unit_cost"),
        "gross_margin_amount": q * F.col("unit_sale_price") - q * F.col("unit_cost"),
        "line_count": F.lit(1),
    }


def reconcile_fact_measures(lines: DataFrame, fact: DataFrame, overview: DataFrame, tol: float = 0.01) -> DataFrame:
    """Lines with a product against the fact, and the fact against the overview."""
    with_product = lines.where(F.col("product_id").isNotNull())
    fact_cols = {m: F.col(m) for m in ADDITIVE_MEASURES}
    return (reconcile_measures("lines_vs_fact", with_product, fact, line_measures(), fact_cols, tol)
            .unionByName(reconcile_measures("fact_vs_overview", fact, overview, fact_cols, fact_cols, tol)))


def check_order_totals(fact: DataFrame, tol: float = 0.01) -> DataFrame:
    """Fact rows whose stored order total differs by more than ``tol`` from the sum
    of net over all fact rows of the order."""
    recomputed = F.sum("net_sales_amount").over(Window.partitionBy("order_id"))
    out = fact.select("line_id", "order_id", "order_total_amount", recomputed.alias("recomputed_total"))
    out = out.where(F.abs(F.col("order_total_amount") - F.col("recomputed_total")) > F.lit(tol))
    return out.select("line_id", "order_id", F.col("order_total_amount").cast(MONEY_TOTAL),
                      F.col("recomputed_total").cast(MONEY_TOTAL))


# ----------------------------------------------------------------------------
# Cross-layer audit


@dataclass
class TableAudit:
    """What the audit checks on one table."""

    layer: str
    name: str
    df: DataFrame | None
    required_columns: Sequence[str] = ()
    not_null: Sequence[str] = ()
    warn_not_null: Sequence[str] = ()
    key: Sequence[str] = ()
    key_severity: str = FAIL
    rules: Mapping[str, Column] = field(default_factory=dict)
    rule_severity: str = FAIL


def _row(layer: str, table: str, check: str, status: Column | str, observed: Column, details: Column | str):
    return [
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        (status if isinstance(status, Column) else F.lit(status)).alias("status"),
        observed.cast("bigint").alias("observed"),
        (details if isinstance(details, Column) else F.lit(details)).alias("details"),
    ]


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _check(check: str, status: str, observed: str, details: str) -> str:
    """One check row as a SQL struct over the stats row's columns."""
    return (f"named_struct('check_name', {_lit(check)}, 'status', {status}, "
            f"'observed', CAST({observed} AS BIGINT), 'details', {details})")


def _status(count: str, severity: str) -> str:
    return f"CASE WHEN {count} = 0 THEN '{PASS}' ELSE '{severity}' END"


def audit_table(spec: TableAudit) -> DataFrame | None:
    """Readiness, columns, NULLs, rules and grain from one fused aggregate.

    The grain check counts surplus rows as rows with a full key minus distinct
    keys, inside the same aggregate. The aggregate's single row becomes one row
    per check through a single SQL ``explode`` expression, so a table costs one
    small plan however many checks it has.
    """
    if spec.df is None:
        return None
    df = spec.df
    missing = check_required_columns(df, spec.required_columns)
    checked_nn = list(spec.not_null) + [c for c in spec.warn_not_null if c not in spec.not_null]
    present_nn = [c for c in checked_nn if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(present_nn)]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(f"_rule_{i}") for i, p in enumerate(spec.rules.values())]
    keyed = bool(spec.key) and all(k in df.columns for k in spec.key)
    if keyed:
        # Surplus rows = rows with a full key minus distinct keys, in the same aggregate.
        full_key = F.lit(True)
        for k in spec.key:
            full_key = full_key & F.col(k).isNotNull()
        aggs += [F.count_if(full_key).alias("_keyed"), F.count_distinct(*[F.col(k) for k in spec.key]).alias("_keys")]
    stats = df.agg(*aggs)
    checks = [
        _check("table_ready", f"CASE WHEN _rows > 0 THEN '{PASS}' ELSE '{FAIL}' END", "_rows",
               "concat('rows=', CAST(_rows AS STRING))"),
        _check("required_columns", _lit(PASS if not missing else FAIL), str(len(missing)),
               _lit("missing=" + ",".join(missing))),
    ]
    for c in checked_nn:
        severity = FAIL if c in spec.not_null else WARN
        if c in present_nn:
            n = f"_null_{present_nn.index(c)}"
            checks.append(_check(f"not_null:{c}", _status(n, severity), n, _lit("null rows")))
        else:
            checks.append(_check(f"not_null:{c}", _lit(FAIL), "-1", _lit("column missing")))
    for i, name in enumerate(spec.rules):
        n = f"_rule_{i}"
        checks.append(_check(f"rule:{name}", _status(n, spec.rule_severity), n, _lit("violating rows")))
    if keyed:
        checks.append(_check("grain:" + ",".join(spec.key), _status("(_keyed - _keys)", spec.key_severity),
                             "(_keyed - _keys)", "concat('distinct_keys=', CAST(_keys AS STRING))"))
    rows = stats.selectExpr(f"explode(array({', '.join(checks)})) AS c")
    return rows.selectExpr(f"{_lit(spec.layer)} AS layer", f"{_lit(spec.name)} AS table_name", "c.check_name",
                           "c.status", "c.observed", "c.details")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by name in a balanced tree: each step analyses two halves instead of
    an ever longer chain, and Catalyst flattens the nested unions again."""
    parts = list(parts)
    while len(parts) > 1:
        parts = [parts[i].unionByName(parts[i + 1]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def audit_report(tables: Sequence[TableAudit], extra: Sequence[DataFrame] = ()) -> DataFrame:
    """All checks of all tables as rows of (layer, table_name, check_name, status,
    observed, details); a table given as None is reported missing and skipped."""
    parts = []
    for spec in tables:
        part = audit_table(spec)
        if part is None:
            continue
        parts.append(part)
    parts.extend(extra)
    return union_all(parts)


def reconciliation_rows(layer: str, table: str, reconciled: DataFrame) -> DataFrame:
    """Audit rows from a ``reconcile_measures`` result, one per (comparison, measure)."""
    return reconciled.select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
        F.concat(F.lit("reconcile:"), F.col("comparison"), F.lit(":"), F.col("measure")).alias("check_name"),
        F.col("status"), F.lit(None).cast("bigint").alias("observed"),
        F.concat(F.lit("difference="), F.col("difference").cast("string")).alias("details"))


def status_rows(layer: str, table: str, prefix: str, checks: DataFrame, name_col: str, count_col: str) -> DataFrame:
    """Audit rows from a check result with a name, a count and a status column."""
    return checks.select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
        F.concat(F.lit(prefix), F.col(name_col)).alias("check_name"), F.col("status"),
        F.col(count_col).cast("bigint").alias("observed"), F.lit("").alias("details"))


def monitor_row(layer: str, table: str, check: str, observed: DataFrame, details: str) -> DataFrame:
    """An always-passing monitor that reports a one-row, one-column count."""
    return observed.select(*_row(layer, table, check, PASS, F.col(observed.columns[0]), details))


def audit_summary(report: DataFrame, fail_on_errors: bool = True) -> DataFrame:
    """Counts for each of PASS, WARN and FAIL, 0 included. With ``fail_on_errors`` any FAIL
    raises when the result is computed, listing every failed and warning check with its
    details; warnings alone never raise."""
    said = F.concat_ws(" ", "status", F.concat_ws(".", "layer", "table_name"), "check_name", "details")
    # A report has a few hundred checks, however large the tables are.
    one = report.agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("PASS", "WARN", FAIL)],
                     F.array_sort(F.collect_list(F.when(F.col("status") != "PASS", said))).alias("listed"))
    if fail_on_errors:
        failed = F.when(F.col(FAIL) > 0, F.raise_error(F.concat(F.lit("data quality audit: "), F.array_join("listed", "; "))))
        one = one.where(F.coalesce(failed.cast("boolean"), F.lit(True)))
    rows = F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("check_count")) for s in ("PASS", "WARN", FAIL)])
    return one.select(F.inline(rows))
