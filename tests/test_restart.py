"""A stored table after a run that stopped in the middle of an overwrite. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfplan import schemas
from shelfplan.plans import ingest
from shelfplan.sources import store

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def sales(spark, count, hour):
    rows = [(1, branch, day, day.isoweekday(), count, dt.datetime(2024, 1, 3, hour)) for branch in (1, 2) for day in DAYS]
    return spark.createDataFrame(rows, schemas.SALE)


def jobs(spark, path):
    return {
        "replace_rows": lambda rows: store.replace_rows(spark, path, rows, schemas.SALE, "sale_date", DAYS[:1], branch_id=1),
        "rewrite_all": lambda rows: store.rewrite_all(spark, path, rows, schemas.SALE, "sale_date"),
        "merge_latest": lambda rows: ingest.merge_latest(spark, path, rows, "sale"),
        "append_distinct": lambda rows: ingest.append_distinct(spark, path, rows, schemas.SALE, "sale_date"),
    }


@pytest.mark.parametrize("name", ["replace_rows", "rewrite_all", "merge_latest", "append_distinct"])
def test_restart_after_a_lost_date_equals_one_clean_run(spark, scratch_dir, monkeypatch, name):
    tables = {}
    for kind in ("clean", "stopped"):
        path = f"{scratch_dir}/{kind}"
        store.seed_store(spark, sales(spark, 5, 1), path, schemas.SALE, "sale_date")
        new = sales(spark, 7, 2)
        new = new.where((F.col("branch_id") == 1) & (F.col("sale_date") == DAYS[0])) if name == "replace_rows" else new
        if kind == "stopped":
            def stop(spark, folder, path, *rest):
                fs, day = store._file_system(spark, f"{path}/sale_date={DAYS[0]}")
                fs.rename(day, store._file_system(spark, f"{scratch_dir}/gone")[1])  # the old files are gone, the new ones not there
                raise KeyboardInterrupt

            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(store, "_overwrite", stop)
                jobs(spark, path)[name](new)
            assert store.read_store(spark, path, schemas.SALE, "sale_date").where(F.col("sale_date") == DAYS[0]).isEmpty()
        jobs(spark, path)[name](new)
        tables[kind] = sorted(map(tuple, store.read_store(spark, path, schemas.SALE, "sale_date").collect()))
    assert tables["stopped"] == tables["clean"] and len({row[2] for row in tables["clean"]}) == 2
