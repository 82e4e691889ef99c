"""Session-level helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.stayflow.workDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run or a test), a fresh folder is made
    and registered; on a cluster the setting is expected to be present.
    """
    sc = spark.sparkContext
    active = sc.getCheckpointDir()
    if active:
        return active
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="stayflow-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``spark.stayflow.workDir``, or ``stayflow-tables`` in ``spark.checkpoint.dir``.

    Both are the same for every application with these settings, so later ones find the tables. Only a
    session with neither (a local run) gets a folder of its own.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return os.path.join(shared.rstrip("/"), "stayflow-tables")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under :func:`work_dir` for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
