"""Joining facts to the product, store and packaging dimensions.

The joins carry no hints: Spark broadcasts a dimension whose size in bytes is
below its threshold, as planned or as measured while the query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_packaging(product: DataFrame, box_type: DataFrame) -> DataFrame:
    """Products with the units per box of their box type.

    Products whose box type is null or unknown give no row; a box type with an
    unknown capacity gives a null ``count_of_units``.
    """
    boxes = box_type.select("box_type_id", "count_of_units")
    return product.select("product_id", "name", "box_type_id").join(boxes, "box_type_id", "inner").select(
        "product_id", "name", "box_type_id", "count_of_units"
    )


def product_capacity(product: DataFrame, box_type: DataFrame) -> DataFrame:
    """``product_id, box_type_id, count_of_units`` for products with a known box type."""
    return product_packaging(product, box_type).select("product_id", "box_type_id", "count_of_units")


def attach_names(facts: DataFrame, product: DataFrame, branch: DataFrame,
                 product_col: str = "product", branch_col: str = "branch") -> DataFrame:
    """Inner-join facts to product and branch by id and add their names."""
    products = product.select("product_id", F.col("name").alias(product_col))
    branches = branch.select("branch_id", F.col("name").alias(branch_col))
    return facts.join(products, "product_id", "inner").join(branches, "branch_id", "inner")


def named_sales(valid_sale: DataFrame, product: DataFrame, branch: DataFrame) -> DataFrame:
    """Valid daily sales with product and store names; unmatched ids drop."""
    named = attach_names(valid_sale, product, branch)
    return named.select("product_id", "branch_id", "sale_date", "dw", "sale_count", "product", "branch")


def shipment_units(valid_load_plan: DataFrame, product: DataFrame, box_type: DataFrame,
                   branch: DataFrame) -> DataFrame:
    """Stored shipments with names, box capacity and units shipped."""
    capacity = product_capacity(product, box_type).select("product_id", "count_of_units")
    with_cap = valid_load_plan.join(capacity, "product_id", "inner")
    named = attach_names(with_cap, product, branch)
    return named.select(
        "product_id", "branch_id", "load_plan_date", "branch", "product", "load_plan_box_count",
        "count_of_units",
        (F.col("load_plan_box_count").cast("long") * F.col("count_of_units").cast("long")).alias("units"),
    )
