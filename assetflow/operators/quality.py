"""Load-time validation of the stored tables.

``rule_violations`` lists every row that breaks a NOT NULL, enum, length or
key rule of the declared schema, one row per broken rule.  The checks are
column expressions over one pass per table, plus one grouped count per table
for duplicate keys; a key held by many rows emits one violation per extra
copy, never a pair per two copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.functions.text import code_key
from assetflow.schemas import ENUMS, NOT_NULL

# Character limits checked at load time (TEXT columns have none).
LOAD_LENGTH_LIMITS = {
    "jobs": {"jobID": 50, "kunde": 255, "title": 255},
    "devices": {"type": 100, "name": 255, "barcode": 255, "location": 255},
    "scans": {"barcode": 255, "location": 255, "scanned_by": 255},
    "maintenance_log": {"performed_by": 255},
    "settings": {"setting_key": 100, "updated_by": 255},
}


def _violations(df: DataFrame, table: str) -> DataFrame | None:
    checks = []
    for column in NOT_NULL.get(table, ()):
        checks.append((column, "not_null", F.col(column).isNull()))
    for (t, column), (allowed, nullable) in ENUMS.items():
        if t != table:
            continue
        bad = ~F.coalesce(code_key(column).isin(*allowed), F.lit(False))
        if nullable:
            bad = F.col(column).isNotNull() & bad
        checks.append((column, "enum", bad))
    for column, limit in LOAD_LENGTH_LIMITS.get(table, {}).items():
        checks.append((column, "length", F.coalesce(F.char_length(column) > limit, F.lit(False))))
    if not checks:
        return None
    found = F.array(
        *[F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for c, rule, bad in checks]
    )
    return (
        df.select(F.col("id").alias("row_id"), F.explode(F.filter(found, lambda x: x.isNotNull())).alias("v"))
        .select(
            F.lit(table).alias("table_name"),
            "row_id",
            F.col("v.column_name").alias("column_name"),
            F.col("v.rule").alias("rule"),
        )
    )


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    """One row per occurrence of an id beyond its first."""
    counts = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.col("id").alias("row_id"),
        F.lit("id").alias("column_name"),
        F.lit("duplicate").alias("rule"),
        F.explode(F.sequence(F.lit(2), F.col("n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_id, column_name, rule for every broken rule of every given table."""
    parts = []
    for table, df in tables.items():
        checked = _violations(df, table)
        if checked is not None:
            parts.append(checked)
        parts.append(_duplicates(df, table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_rows(df: DataFrame, table: str, violations: DataFrame) -> DataFrame:
    """Rows of ``table`` that break no column rule, one row per id."""
    bad_ids = (
        violations.where((F.col("table_name") == table) & (F.col("rule") != "duplicate"))
        .select(F.col("row_id").alias("id"))
        .distinct()
    )
    return df.join(bad_ids, "id", "left_anti").dropDuplicates(["id"])
