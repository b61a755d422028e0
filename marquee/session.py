"""Where jobs keep durable state: the cluster's shared checkpoint folder.

Jobs that cut lineage or keep streaming progress need a folder every executor
can reach. It is the session's ``spark.checkpoint.dir``. Where that is unset, a
session on a single machine uses a folder under the SQL warehouse, and one on a
cluster is refused.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, set on the context if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable per-job, per-input folder under :func:`checkpoint_root`.

    The same job over the same inputs resumes from the same folder; other
    inputs get their own.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/marquee/{job}/{digest}"


def run_id() -> str:
    """A sortable identifier unique to one run, usable in table names."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def share_code(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per Spark application.

    Functions that run in Python workers are imported there by name, so the
    workers need the package even when only the driver has it installed.
    """
    context = spark.sparkContext
    if getattr(context, "_marquee_shared", False):
        return
    folder = os.path.realpath(tempfile.mkdtemp(prefix="marquee-code-"))
    archive = os.path.join(folder, f"{PACKAGE.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(PACKAGE.rglob("*.py")):
            out.write(source, str(source.relative_to(PACKAGE.parent)))
    context.addPyFile(archive)
    context._marquee_shared = True
