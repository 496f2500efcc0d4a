"""Declared schemas of the seven replenishment tables.

Tables are always read with these schemas; nothing is inferred.  Natural keys
are unique only after keeping the latest load (see ``operators.latest``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOX_TYPE = _schema(("box_type_id", LongType()), ("count_of_units", IntegerType()))

PRODUCT = _schema(("product_id", LongType()), ("name", StringType()), ("box_type_id", LongType()))

BRANCH = _schema(("branch_id", LongType()), ("name", StringType()))

SALE = _schema(
    ("product_id", LongType()),
    ("branch_id", LongType()),
    ("sale_date", DateType()),
    ("dw", IntegerType()),
    ("sale_count", IntegerType()),
    ("loaded_at", TimestampType()),
)

REMAIN = _schema(
    ("product_id", LongType()),
    ("branch_id", LongType()),
    ("remain_date", DateType()),
    ("remain_count", IntegerType()),
    ("loaded_at", TimestampType()),
)

SALES_PLAN = _schema(
    ("product_id", LongType()),
    ("branch_id", LongType()),
    ("sale_plan_date", DateType()),
    ("dw", IntegerType()),
    ("sale_plan_count", IntegerType()),
    ("planned_at", TimestampType()),
)

LOAD_PLAN = _schema(
    ("product_id", LongType()),
    ("branch_id", LongType()),
    ("load_plan_date", DateType()),
    ("load_plan_box_count", IntegerType()),
    ("planned_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "box_type": BOX_TYPE,
    "product": PRODUCT,
    "branch": BRANCH,
    "sale": SALE,
    "remain": REMAIN,
    "sales_plan": SALES_PLAN,
    "load_plan": LOAD_PLAN,
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

PAIR = ("product_id", "branch_id")

# Fact tables: natural key, load-time column and count column.  The latest
# load-time wins per key; ties go to the largest count, nulls lowest.
FACTS: dict[str, tuple[tuple[str, ...], str, str]] = {
    "sale": (PAIR + ("sale_date",), "loaded_at", "sale_count"),
    "remain": (PAIR + ("remain_date",), "loaded_at", "remain_count"),
    "sales_plan": (PAIR + ("sale_plan_date",), "planned_at", "sale_plan_count"),
    "load_plan": (PAIR + ("load_plan_date",), "planned_at", "load_plan_box_count"),
}
