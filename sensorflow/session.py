"""Session defaults and the shared working folder used by streaming jobs."""

from __future__ import annotations

import os
import posixpath
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_READY: set[str] = set()
_LOCK = threading.Lock()


def build_session(master: str = "local[*]", app_name: str = "sensorflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Event-time arithmetic in this library never depends on the session time
    zone, but pinning it to UTC keeps printed timestamps comparable.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def prepare(spark: SparkSession) -> None:
    """Ship this package to the Python workers and, on a local run, name a checkpoint folder.

    Called by the table readers, so every job is ready to run on a fresh
    session.  The package is shipped once per application.  A session that
    names ``spark.checkpoint.dir`` (a cluster's shared folder) keeps it; only
    a local session without one gets a fresh folder of its own.
    """
    key = spark.conf.get("spark.app.id", None) or str(id(spark))
    with _LOCK:
        if key in _READY:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        bundle = shutil.make_archive(
            os.path.join(tempfile.mkdtemp(prefix="run-"), "sensorflow"),
            "zip",
            os.path.dirname(package),
            os.path.basename(package),
        )
        try:
            sc = spark.sparkContext
        except Exception:  # Spark Connect: ship as an artifact, name the folder by conf
            spark.addArtifacts(bundle, pyfile=True)
            if _is_local(spark) and not spark.conf.get("spark.checkpoint.dir", None):
                try:
                    spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
                except Exception:  # static on this server; stream jobs then ask for it
                    pass
        else:
            sc.addPyFile(bundle)
            named = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            if not named and _is_local(spark):
                sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        _READY.add(key)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by the session.

    Streaming checkpoints, materialized intermediate tables and job outputs
    live below it, so they survive the loss of any executor.  Raises when the
    session names none: a machine-local folder would not survive on a cluster.
    """
    prepare(spark)
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return posixpath.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
