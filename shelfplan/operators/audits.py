"""Audits of the stored feeds: repeats, corrections, late loads, orphans, re-runs.

These look at stored rows as they are, repeats included, unless noted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.dates import iso_weekday, month_start, utc_date
from shelfplan.functions.text import normalize_name
from shelfplan.sources.tables import spread_by

PAIR = ["product_id", "branch_id"]


def weekday_mismatch_audit(sale: DataFrame) -> DataFrame:
    """Stores whose stored weekday numbers disagree with the ISO weekday of the date."""
    rows = sale.where(F.col("dw").isNotNull())
    iso = iso_weekday(F.col("sale_date"))
    grouped = rows.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dw") != iso, 1)).alias("mismatched"),
        F.count(F.when(F.col("dw") == (iso % 7) + 1, 1)).alias("sunday_first"),
    )
    flagged = grouped.where(F.col("mismatched") > 0)
    return flagged.withColumn("mismatch_share", F.col("mismatched") / F.col("rows"))


def sales_duplicate_audit(sale: DataFrame) -> DataFrame:
    """Sale keys sent more than once, with exact repeats told apart from corrections.

    Identical whole rows are collapsed with a count first, then rows sharing a
    count value, then keys; each level is a plain grouped count, so there is
    no distinct aggregation and no collected list, however many copies a key has.
    Rows are partitioned by key once, which serves all three levels.
    """
    key = PAIR + ["sale_date"]
    copies = spread_by(sale, *key).groupBy(*sale.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_count = copies.groupBy(*key, "sale_count").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    per_key = per_count.groupBy(*key).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_distinct").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_counts"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )
    repeated = per_key.where(F.col("rows") > 1)
    return repeated.select(
        *key, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "distinct_counts", "first_loaded_at", "last_loaded_at",
    )


def orphan_reference_audit(facts: dict[str, DataFrame], product: DataFrame, branch: DataFrame) -> DataFrame:
    """Per fact table and id column, ids missing from the referenced dimension, with row counts."""
    refs = {
        "product_id": product.select("product_id").distinct(),
        "branch_id": branch.select("branch_id").distinct(),
    }
    parts = []
    for table_name, df in facts.items():
        for column, known in refs.items():
            counts = df.groupBy(F.col(column)).agg(F.count(F.lit(1)).alias("rows"))
            missing = counts.join(known, column, "left_anti")
            parts.append(missing.select(
                F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).alias("id"), "rows",
            ))
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report(sale: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Rows, late rows and the largest delay per store and month of the sale date."""
    delay = F.datediff(utc_date(F.col("loaded_at")), F.col("sale_date"))
    rows = sale.select("branch_id", month_start(F.col("sale_date")).alias("month"), delay.alias("_delay"))
    return rows.groupBy("branch_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_after_days, 1)).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def plan_change_audit(stored: DataFrame, date_col: str, count_col: str, first_name: str,
                      last_name: str) -> DataFrame:
    """Keys planned in at least two runs, with the first and last run's value.

    Rows are reduced to one per key and run time (largest value) first; the
    first and last values are then ``min_by`` / ``max_by`` over run times.
    """
    key = PAIR + [date_col]
    runs = stored.groupBy(*key, "planned_at").agg(F.max(count_col).alias("_v"))
    grouped = runs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("planned_at").alias("first_planned_at"),
        F.max("planned_at").alias("last_planned_at"),
        F.min_by("_v", "planned_at").alias(first_name),
        F.max_by("_v", "planned_at").alias(last_name),
    )
    changed = grouped.where(F.col("runs") >= 2)
    return changed.withColumn("delta", (F.col(last_name) - F.col(first_name)).cast("int"))


def sales_plan_change_audit(sales_plan: DataFrame) -> DataFrame:
    return plan_change_audit(sales_plan, "sale_plan_date", "sale_plan_count", "first_count", "last_count")


def load_plan_change_audit(load_plan: DataFrame) -> DataFrame:
    return plan_change_audit(load_plan, "load_plan_date", "load_plan_box_count", "first_boxes", "last_boxes")


def _blank(name_col: str):
    return F.col(name_col).isNull() | (F.regexp_replace(F.col(name_col), r"(?U)^\s+|\s+$", "") == "")


def validate_catalogue(product: DataFrame, box_type: DataFrame, branch: DataFrame) -> DataFrame:
    """Every broken catalogue rule as (table_name, id, rule)."""
    known_types = box_type.select("box_type_id").distinct()

    def rule(df: DataFrame, table_name: str, id_col: str, name: str) -> DataFrame:
        return df.select(F.lit(table_name).alias("table_name"), F.col(id_col).alias("id"), F.lit(name).alias("rule"))

    def repeated(df: DataFrame, table_name: str, id_col: str) -> DataFrame:
        counts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return rule(counts, table_name, id_col, "repeated_id")

    parts = [
        rule(product.where(F.col("box_type_id").isNull()), "product", "product_id", "missing_box_type"),
        rule(product.where(F.col("box_type_id").isNotNull()).join(known_types, "box_type_id", "left_anti"),
             "product", "product_id", "unknown_box_type"),
        rule(box_type.where(F.col("count_of_units").isNull()), "box_type", "box_type_id", "unknown_capacity"),
        rule(box_type.where(F.col("count_of_units") <= 0), "box_type", "box_type_id", "bad_capacity"),
        rule(product.where(_blank("name")), "product", "product_id", "missing_name"),
        rule(branch.where(_blank("name")), "branch", "branch_id", "missing_name"),
        repeated(product, "product", "product_id"),
        repeated(box_type, "box_type", "box_type_id"),
        repeated(branch, "branch", "branch_id"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def duplicate_names(product: DataFrame, branch: DataFrame) -> DataFrame:
    """Names shared by at least two rows once case and white space are ignored."""
    def shared(df: DataFrame, table_name: str) -> DataFrame:
        named = df.select(F.col("name"), normalize_name(F.col("name")).alias("normalized")).where(
            F.col("normalized").isNotNull() & (F.col("normalized") != "")
        )
        spellings = named.groupBy("normalized", "name").agg(F.count(F.lit(1)).alias("_n"))
        grouped = spellings.groupBy("normalized").agg(
            F.sum("_n").alias("ids"), F.count(F.lit(1)).alias("spellings")
        )
        return grouped.where(F.col("ids") >= 2).select(
            F.lit(table_name).alias("table_name"), "normalized", "ids", "spellings"
        )

    return shared(product, "product").unionByName(shared(branch, "branch"))
