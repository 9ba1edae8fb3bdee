"""Integrity checks of the star tables: the rules a warehouse would enforce
on insert, run as distributed aggregations that count violations.

Each rule is one pass over one table (a grouped count for repeats, a
filter-count for nulls and lengths, an anti join for orphans); the results
are unioned into one small report of broken rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.key_bitmaps import with_possible_members
from salesloom.session import cut_lineage
from salesloom.sources.tables import LOCATION_COLUMNS

#: Primary key of each star table.
PRIMARY_KEYS = {
    "dimension_date": "date_id",
    "dimension_product": "product_id",
    "dimension_location": "location_id",
    "dimension_order": "order_id",
    "fact_sales": "row_id",
}

#: Unique constraints besides the primary keys.
UNIQUE_KEYS = {
    "dimension_date": ["order_date"],
    "dimension_location": LOCATION_COLUMNS,
}

#: Longest text each column may hold, in characters.
LENGTH_LIMITS = {
    "row_id": 20, "customer_id": 20, "order_id": 20, "product_id": 20,
    "ship_mode": 20, "region": 20, "month_name": 20,
    "city": 100,
    "country": 50, "state": 50, "category": 50, "sub_category": 50,
}

#: Foreign keys of the fact: column -> (parent table, parent column).
FOREIGN_KEYS = {
    "order_id": ("dimension_order", "order_id"),
    "product_id": ("dimension_product", "product_id"),
    "date_id": ("dimension_date", "date_id"),
    "location_id": ("dimension_location", "location_id"),
}

REPORT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def _row(table: str, rule: str, column: str, count_expr) -> list:
    return [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), count_expr.cast("long").alias("violations"))]


def _repeated_rows(df: DataFrame, cols: list[str], table: str, rule: str, skip_nulls: bool) -> DataFrame:
    """Rows whose value of ``cols`` occurs more than once."""
    base = df.select(*cols)
    if skip_nulls:
        cond = None
        for c in cols:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        base = base.filter(cond)
    counts = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(",".join(cols)).alias("column_name"), F.col("violations").cast("long").alias("violations"),
    )


def _scan_rules(df: DataFrame, table: str) -> DataFrame:
    """Null-key and over-length counts of one table, in a single pass."""
    structs = []
    pk = PRIMARY_KEYS[table]
    structs += _row(table, "pk_null", pk, F.count_if(F.col(pk).isNull()))
    for c, limit in LENGTH_LIMITS.items():
        if c in df.columns:
            structs += _row(table, "too_long", c, F.count_if(F.char_length(F.col(c)) > limit))
    return df.agg(F.array(*structs).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def constraint_violations(tables: dict[str, DataFrame], include_orphans: bool = False) -> DataFrame:
    """One row per (table, rule, column) with violations > 0.

    Rules: ``pk_null``, ``pk_repeated`` (every row whose key occurs more than
    once), ``unique_repeated`` (a tuple holding a null never repeats),
    ``too_long`` and, with ``include_orphans``, ``fk_orphan`` per fact
    foreign key whose non-null value has no parent row.
    """
    parts = []
    for table, df in tables.items():
        parts.append(_scan_rules(df, table))
        parts.append(_repeated_rows(df, [PRIMARY_KEYS[table]], table, "pk_repeated", skip_nulls=True))
        if table in UNIQUE_KEYS:
            parts.append(_repeated_rows(df, UNIQUE_KEYS[table], table, "unique_repeated", skip_nulls=True))
    if include_orphans:
        counts = orphan_facts(tables).groupBy("foreign_key").agg(F.count(F.lit(1)).alias("violations"))
        parts.append(counts.select(
            F.lit("fact_sales").alias("table_name"), F.lit("fk_orphan").alias("rule"),
            F.col("foreign_key").alias("column_name"), F.col("violations").cast("long").alias("violations"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("violations") > 0)


def orphan_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (fact row, foreign key) whose non-null key names no
    parent row; a repeated fact row is listed each time.

    Only the distinct keys of the facts meet the parents. The facts themselves
    stay where they are, except for those whose key may be one without a parent.
    """
    fact = tables["fact_sales"]
    missing = []
    for column, (parent, parent_key) in FOREIGN_KEYS.items():
        named = tables[parent].select(F.col(parent_key).alias(column))
        unnamed = fact.select(column).dropna().distinct().join(named, column, "left_anti")
        missing.append(unnamed.select(F.lit(column).alias("foreign_key"), F.col(column).cast("string").alias("value")))
    missing = cut_lineage(reduce(DataFrame.unionAll, missing))
    references = fact.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("foreign_key"), F.col(c).cast("string").alias("value")) for c in FOREIGN_KEYS
    ])).alias("key")).select("row_id", "key.*").filter(F.col("value").isNotNull())
    keys = ["foreign_key", "value"]
    suspects = with_possible_members(references, missing, keys, "suspect").filter("suspect").drop("suspect")
    return suspects.join(missing, keys, "left_semi").select("row_id", *keys)


def with_broken_rule(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows of one star table with ``broken_rule``, the first rule that a
    row breaks, or null.

    Rules are those of :func:`constraint_violations`. Of rows that share a key,
    none is known to be right, so all break the rule. ``parents`` holds the
    dimensions that the fact's foreign keys must name; their keys are unique.
    """
    key = PRIMARY_KEYS[table]
    rules = [(F.col(key).isNull(), "pk_null")]
    rules += [(F.char_length(c) > limit, f"too_long:{c}") for c, limit in LENGTH_LIMITS.items() if c in df.columns]
    lookups = []
    for rule, cols in (("pk_repeated", [key]), ("unique_repeated", UNIQUE_KEYS.get(table))):
        if cols:
            repeated = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
            lookups.append((repeated, dict(zip(cols, cols)), rule))
            rules.append((F.col(rule).isNotNull(), rule))
    if table == "fact_sales":
        for column, (parent, parent_key) in FOREIGN_KEYS.items():
            rule = f"fk_orphan:{column}"
            lookups.append((parents[parent], {column: parent_key}, rule))
            rules.append((F.col(column).isNotNull() & F.col(f"`{rule}`").isNull(), rule))
    judged = df
    for found, cols, flag in lookups:
        named = found.select(*[F.col(theirs).alias(f"{flag}.{ours}") for ours, theirs in cols.items()],
                             F.lit(True).alias(flag))
        same = [F.col(ours) == F.col(f"`{flag}.{ours}`") for ours in cols]
        judged = judged.join(named, same, "left")
    broken = F.coalesce(*[F.when(condition, F.lit(rule)) for condition, rule in rules])
    return judged.select(*df.columns, broken.alias("broken_rule"))
