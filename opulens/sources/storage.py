"""Where jobs write their tables, and how.

Results, fitted stages and lineage cuts go to the cluster's shared folder, the
one named by ``spark.checkpoint.dir``.  ``opulens.output.dir`` may point
results elsewhere.  Every write goes to a fresh folder named for the job and a
run id, so no run overwrites or removes what another wrote.
"""

from __future__ import annotations

import logging
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "opulens.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset and
    Spark runs in local mode does it take a fresh local folder (and set it as
    the checkpoint folder); on a cluster an unset setting is an error, as a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        existing = sc.getCheckpointDir()
        if existing:
            # Spark appends a random folder to the configured one.
            return os.path.dirname(existing.rstrip("/"))
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="opulens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return root or os.path.join(shared_dir(spark), "opulens")


def new_output_path(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used: <root>/<job>/<time>-<random>."""
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]
    return os.path.join(output_root(spark), job, run)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the table read back.

    Reading the written table back cuts the lineage: later stages, and any
    retry after a lost executor, start from the files instead of recomputing.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("wrote %s", path)
    return df.sparkSession.read.parquet(path)


def write_job_table(df: DataFrame, job: str) -> DataFrame:
    return write_table(df, new_output_path(df.sparkSession, job))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder now and return the checkpointed copy.

    Used where a plan reads the same intermediate table several times: the
    upstream work runs once, and a lost executor re-reads files instead of
    recomputing the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    Any change to an input gives a new digest, so tables derived from the
    inputs can be reused exactly as long as the inputs stay as they were."""
    import hashlib

    entries = []
    for path in paths:
        p, fs = _hadoop_fs(spark, path)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:24]


def _complete_versions(spark: SparkSession, folder: str) -> list[str]:
    p, fs = _hadoop_fs(spark, os.path.join(folder, "*", "_SUCCESS"))
    found = fs.globStatus(p) or []
    return sorted(st.getPath().getParent().toString() for st in found)


def derived_table(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """The table ``build()`` derives from ``inputs``, written once per input
    fingerprint under the output root and read back by every later caller.

    Jobs that summarise the same cleaned list then read one written table
    instead of each repeating the cleaning shuffles.  A version counts only once
    its write committed; an interrupted write is ignored and a new one made."""
    folder = os.path.join(output_root(spark), "derived", name, fingerprint(spark, inputs))
    done = _complete_versions(spark, folder)
    if not done:
        run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]
        build().write.mode("errorifexists").parquet(os.path.join(folder, run))
        done = _complete_versions(spark, folder)
    return spark.read.parquet(done[0])
