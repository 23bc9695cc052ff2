"""Where jobs write: below the checkpoint folder the session names."""

from tablewright.session import new_run_dir, work_root


def test_work_root_is_below_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = work_root(spark)
    expected_base = configured or spark.sparkContext.getCheckpointDir()
    assert root.startswith(expected_base.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir()  # DataFrame.checkpoint works after work_root
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
