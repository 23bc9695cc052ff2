"""Session helpers: where jobs may write intermediate and published data.

Jobs that stage files or cut lineage write below one shared root folder.  On a cluster that root
is the folder named by ``spark.checkpoint.dir`` (a location every executor can reach).  When the
session names none -- a local test session, for instance -- a folder below the SQL warehouse is
registered as the checkpoint directory and used instead.  Machine-local temporary folders are never
used, since executors on other hosts could not read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "_tablewright"


def work_root(spark: SparkSession) -> str:
    """Return the shared root folder for this session's job output.

    The folder named by ``spark.checkpoint.dir`` is used, and registered as the checkpoint directory if
    the context has none yet (so ``DataFrame.checkpoint`` works).  Only when nothing is configured is a
    folder below the SQL warehouse registered.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if configured:
            sc.setCheckpointDir(configured)
        else:
            sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    root = configured or sc.getCheckpointDir()
    return root.rstrip("/") + "/" + _WORK_SUBDIR


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for published data, below the SQL warehouse, so that clearing checkpoints leaves it alone."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{_WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
