"""The command-line entry: job lookup and a run that writes its result."""

import pytest

from tessera.__main__ import find_job, main
from tessera.plans import events
from tests.conftest import data_dir


def test_find_job_names_plan_functions():
    assert find_job("events.daily_metrics") is events.daily_metrics
    bad_names = ("events", "nope.daily_metrics", "events._events", "events.no_such_job", "events.read_table")
    for bad in bad_names + ("archival.run_archive", "replication.relay"):
        with pytest.raises(SystemExit):
            find_job(bad)


def test_main_writes_the_result(spark, tmp_dir):
    root = f"{data_dir()}/sf0.001"
    main(["retail.top_categories", root, f"{tmp_dir}/out"])
    written = spark.read.parquet(f"{tmp_dir}/out")
    assert written.columns == ["category", "sum_quantity"]
    assert written.count() == 5


def test_existing_output_needs_overwrite(spark, tmp_dir):
    root = f"{data_dir()}/sf0.001"
    main(["retail.top_categories", root, f"{tmp_dir}/out"])
    with pytest.raises(Exception, match="already exists"):
        main(["retail.top_categories", root, f"{tmp_dir}/out"])
    main(["retail.top_categories", root, f"{tmp_dir}/out", "--overwrite"])
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 5
