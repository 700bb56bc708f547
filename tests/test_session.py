"""Session helpers: shared folders and concurrent jobs."""

import time

import pytest

from tillroll.session import new_work_dir, run_together, shared_dir


def test_work_dirs_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    first, second = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert first != second
    assert first.startswith(base) and second.startswith(base)


def test_results_keep_their_order(spark):
    calls = [lambda n=n: spark.range(n).count() for n in (5, 1, 3)]
    assert run_together(spark, calls) == [5, 1, 3]


def test_failure_is_raised_after_every_call_finishes(spark):
    finished = []

    def slow():
        time.sleep(0.5)
        finished.append("slow")
        return 1

    def broken():
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        run_together(spark, [broken, slow])
    assert finished == ["slow"]


def test_threads_inherit_the_job_group(spark):
    sc = spark.sparkContext
    sc.setJobGroup("inherited-group", "test", interruptOnCancel=False)
    try:
        seen = run_together(spark, [lambda: sc.getLocalProperty("spark.jobGroup.id")])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert seen == ["inherited-group"]
