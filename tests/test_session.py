"""Where jobs keep their files, and the UTC setting."""

from __future__ import annotations

from trackwise.session import run_folder, use_utc, work_root


def test_work_root_is_the_sessions_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(root + "/job/") and second.startswith(root + "/job/")


def test_use_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
