"""Session set-up and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "curbside", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables there so that a lost executor
    never loses them. Only a local-mode session without the setting gets a
    fresh folder of its own; a cluster session must name one.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for one output table of one run, inside the work folder."""
    return f"{work_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Executor-side Python (``mapInPandas`` / ``applyInPandas`` decoders and
    resolvers) refers to functions of this package. A zip of the package is
    built once per session on the driver and added with ``addPyFile``, which
    serves it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_curbside_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    base = work_dir(spark)
    local_base = base.removeprefix("file:") if "://" not in base.removeprefix("file:") else tempfile.mkdtemp()
    folder = os.path.join(local_base, f"lib-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder, exist_ok=True)
    bundle_path = os.path.join(folder, "curbside.zip")
    with zipfile.ZipFile(bundle_path, "w") as bundle:
        for parent, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(parent, name)
                    bundle.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(bundle_path)
    sc._curbside_shipped = True
