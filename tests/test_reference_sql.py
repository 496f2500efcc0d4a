"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import diff, duck_connection, duck_rows, normalize, same_rows, spark_rows
from shelfplan import runners
from shelfplan.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dirs, name, scale):
    folder = data_dirs[scale]
    got = spark_rows(getattr(runners, name)(spark, folder))
    want = duck_rows(duck_connection(folder), SQL[name])
    assert same_rows(got, want), diff(normalize(got), normalize(want))
