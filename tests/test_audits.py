"""Catalogue checks and name normalisation on small rows made up for the tests."""

from shelfplan import schemas
from shelfplan.operators import audits


def test_validate_catalogue_reports_every_broken_rule(spark):
    product = spark.createDataFrame([
        (1, "Milk", 1), (2, None, 1), (3, "   ", None), (4, "Tea", 99), (4, "Tea again", 1),
    ], schemas.PRODUCT)
    box_type = spark.createDataFrame([(1, 10), (2, None), (3, 0), (3, -1)], schemas.BOX_TYPE)
    branch = spark.createDataFrame([(7, "North"), (8, "\t"), (7, "North copy")], schemas.BRANCH)
    got = {tuple(r) for r in audits.validate_catalogue(product, box_type, branch).collect()}
    assert got == {
        ("product", 2, "missing_name"), ("product", 3, "missing_name"), ("product", 3, "missing_box_type"),
        ("product", 4, "unknown_box_type"), ("product", 4, "repeated_id"),
        ("box_type", 2, "unknown_capacity"), ("box_type", 3, "bad_capacity"), ("box_type", 3, "repeated_id"),
        ("branch", 8, "missing_name"), ("branch", 7, "repeated_id"),
    }


def test_duplicate_names_ignore_case_and_white_space(spark):
    product = spark.createDataFrame([
        (1, "Гречка  Отборная", 1), (2, " гречка отборная", 1), (3, "ГРЕЧКА\tОТБОРНАЯ ", 1), (4, "Rye bread", 1),
        (5, None, 1), (6, "  ", 1), (7, "rye  bread", 1), (8, "Rye bread", 1),
    ], schemas.PRODUCT)
    branch = spark.createDataFrame([(1, "Harbour"), (2, "Market")], schemas.BRANCH)
    got = {tuple(r) for r in audits.duplicate_names(product, branch).collect()}
    assert got == {("product", "гречка отборная", 3, 3), ("product", "rye bread", 3, 2)}
