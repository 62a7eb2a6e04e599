"""Shared folders for job outputs and lineage cuts.

Jobs write to the shared folder the cluster names in `spark.checkpoint.dir` (the
session's checkpoint directory), never to a machine-local temporary folder, so every
executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails clearly when none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (HDFS, S3, ...) "
            "that every executor can reach before running jobs that save outputs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job `name` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def at_once(*jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs that don't need each other side by side, so that small ones don't leave the cluster idle; their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]
