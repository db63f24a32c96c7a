"""Data-quality rules compiled into aggregations.

A rule is a small spec. ``validate`` runs every rule of a table in one
aggregation pass (plus one grouped count per uniqueness rule) and returns one
row per check:
(table_name, check_name, column_name, element_count, missing_count,
unexpected_count, unexpected_percent, success).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civmetrics.operators.reshape import with_scalars

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("success", T.BooleanType()),
])


@dataclass(frozen=True)
class Rule:
    kind: str
    column: str
    name: str
    values: tuple = field(default_factory=tuple)
    min_length: int | None = None
    max_length: int | None = None


def column_exists(col: str) -> Rule:
    return Rule("exists", col, "column_exists")


def not_null(col: str) -> Rule:
    return Rule("not_null", col, "not_null")


def in_set(col: str, values: Sequence[str]) -> Rule:
    return Rule("in_set", col, "in_set", tuple(values))


def length_between(col: str, min_length: int, max_length: int | None = None, name: str | None = None) -> Rule:
    label = name or (f"length_at_least_{min_length}" if max_length is None else f"length_between_{min_length}_{max_length}")
    return Rule("length", col, label, min_length=min_length, max_length=max_length)


def unique(col: str) -> Rule:
    return Rule("unique", col, "unique")


def _unexpected(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind == "length":
        length = F.length(c.cast("string"))
        bad = length < F.lit(rule.min_length)
        if rule.max_length is not None:
            bad = bad | (length > F.lit(rule.max_length))
        return c.isNotNull() & bad
    raise ValueError(rule.kind)


def _result(table: str, rule: Rule, rows: Column, missing: Column, unexpected: Column) -> Column:
    divisor = rows if rule.kind == "not_null" else rows - missing
    pct = F.when(divisor > 0, F.lit(100.0) * unexpected / divisor)
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(rule.name).alias("check_name"),
        F.lit(rule.column).alias("column_name"),
        rows.cast("long").alias("element_count"), missing.cast("long").alias("missing_count"),
        unexpected.cast("long").alias("unexpected_count"), pct.cast("double").alias("unexpected_percent"),
        (unexpected == 0).alias("success"),
    )


def validate_table(table: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run ``rules`` on one table; one result row per rule, in rule order."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    present = set(df.columns)
    for i, rule in enumerate(rules):
        if rule.kind == "exists" or rule.column not in present:
            continue
        aggs.append(F.count_if(F.col(rule.column).isNull()).alias(f"_miss{i}"))
        if rule.kind in ("in_set", "length"):
            aggs.append(F.count_if(_unexpected(rule)).alias(f"_bad{i}"))
    wide = df.agg(*aggs)
    for i, rule in enumerate(rules):
        if rule.kind == "unique" and rule.column in present:
            repeated = (
                df.where(F.col(rule.column).isNotNull()).groupBy(rule.column).agg(F.count(F.lit(1)).alias("_c"))
                .agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias(f"_bad{i}"))
            )
            wide = with_scalars(wide, repeated)
    results: list[Column] = []
    for i, rule in enumerate(rules):
        if rule.kind == "exists" or rule.column not in present:
            ok = rule.column in present
            results.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(rule.name).alias("check_name"),
                F.lit(rule.column).alias("column_name"),
                F.lit(None).cast("long").alias("element_count"), F.lit(None).cast("long").alias("missing_count"),
                F.lit(None).cast("long").alias("unexpected_count"),
                F.lit(None).cast("double").alias("unexpected_percent"),
                F.lit(ok if rule.kind == "exists" else False).alias("success"),
            ))
            continue
        rows, missing = F.col("_rows"), F.col(f"_miss{i}")
        unexpected = missing if rule.kind == "not_null" else F.col(f"_bad{i}")
        results.append(_result(table, rule, rows, missing, unexpected))
    return wide.select(F.explode(F.array(*results)).alias("_r")).select("_r.*")


def validate(tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Run each table's suite and stack the results."""
    parts = [validate_table(name, tables[name], rules) for name, rules in suites.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_check(table: str, df: DataFrame, key: str) -> DataFrame:
    """row_count, NULL keys and rows whose non-NULL key value repeats."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    agg = per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_c") > 1), F.col("_c"))), F.lit(0))
        .cast("long").alias("duplicated_rows"),
    )
    return agg.select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "row_count", "null_keys",
        "duplicated_rows", ((F.col("null_keys") == 0) & (F.col("duplicated_rows") == 0)).alias("success"))


def foreign_key_check(table: str, df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Fact rows, rows whose non-NULL key is absent from the parent, and distinct such keys."""
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn(
        "_in_parent", F.lit(True))
    # Counted per key first, so a busy key is one row in the join.
    per_key = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    orphan = F.col(col).isNotNull() & F.col("_in_parent").isNull()
    agg = per_key.join(keys, col, "left").agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_c"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_countries"),
    )
    return agg.select(F.lit(table).alias("table_name"), "fact_rows", "orphan_rows", "orphan_countries",
                      (F.col("orphan_rows") == 0).alias("success"))
