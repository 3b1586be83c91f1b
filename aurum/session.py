"""Session helpers: UTC clock, checkpoint folder, default run time."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

from pyspark.sql import SparkSession

#: Default run time used when a job is called without an explicit clock.
DEFAULT_NOW = _dt.datetime(2026, 12, 4, 0, 0, 0, tzinfo=_dt.timezone.utc)


def utc(spark: SparkSession) -> SparkSession:
    """All jobs reason in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="aurum-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{base.rstrip('/')}/{name}-{stamp}-{os.getpid()}"
