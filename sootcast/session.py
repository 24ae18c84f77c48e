"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "sootcast", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution, UTC clock and no web UI.

    ``checkpoint_dir`` names the shared working folder where the cluster sets none.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their stored tables and checkpoints under it, never on a
    machine-local folder. Only a local session without the setting gets a
    temporary folder of its own, as its executors run in the same process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^,]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="sootcast-")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_CODE_TAG: list[str] = []


def code_tag() -> str:
    """Short fingerprint of this package's source, so stored state never outlives the code."""
    import os

    if not _CODE_TAG:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        digest = hashlib.sha1()
        for folder, dirs, names in sorted(os.walk(pkg_dir)):
            dirs.sort()
            for name in sorted(names):
                if name.endswith(".py"):
                    with open(os.path.join(folder, name), "rb") as fh:
                        digest.update(name.encode() + fh.read())
        _CODE_TAG.append(digest.hexdigest()[:8])
    return _CODE_TAG[0]


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint of the folder's files: their names, sizes and times of change."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    row = files.agg(F.count("h"), F.bit_xor("h")).first()
    return f"{row[0]}:{row[1]}"


def workspace(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder for one job's stored tables over one state of an input folder.

    The same job over the same files with the same library code always lands in
    the same place, so a rerun replaces its own output and a restart finds its
    earlier state; new or changed input files, and changed code, start from a
    clean folder. ``job`` names every parameter that the stored tables depend on.
    """
    tag = hashlib.sha1(f"{data_dir.rstrip('/')} {input_state(spark, data_dir)}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sootcast/{tag}-{code_tag()}/{job}"


def kept_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder for a job's tables that live on: merged, backfilled, appended to or loaded again later.

    It stays the same when the input folder's files or the library change. ``job`` names
    every parameter that the stored tables depend on.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sootcast/kept-{tag}/{job}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    The package folder is zipped into the shared folder and added with
    ``addPyFile``, as ``--py-files`` would do at submit time. When the shared
    folder is not a mounted path (e.g. an object store), or when
    ``spark.sootcast.shipPackage`` is ``false``, nothing is shipped and the
    package is expected on the executors already (installed or submitted with
    ``--py-files``).
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if spark.conf.get("spark.sootcast.shipPackage", "true").lower() == "false":
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    files = []
    for folder, _, names in os.walk(pkg_dir):
        for name in sorted(names):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                files.append(path)
                with open(path, "rb") as fh:
                    digest.update(path.encode() + fh.read())
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root or not os.path.isabs(root):
        _SHIPPED.add(app)
        return
    target_dir = os.path.join(root, "sootcast", "_pyfiles")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"sootcast-{digest.hexdigest()[:12]}.zip")
    if not os.path.exists(target):
        partial = f"{target}.{os.getpid()}.part"
        with zipfile.ZipFile(partial, "w") as zf:
            for path in files:
                zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
        os.replace(partial, target)
    sc.addPyFile(target)
    _SHIPPED.add(app)
