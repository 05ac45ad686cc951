"""Session settings the reports rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Reports bucket by UTC day, week and month; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write there.  The setting is read
    from the session (or the context's checkpoint directory).  Where neither is
    set, a session on one machine gets a new temporary folder; on a cluster it is
    an error, as no local folder is shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        d = tempfile.mkdtemp(prefix="ledgerlens-")
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write to the shared folder and read back, so that several later steps, and
    lost executors, start from the files instead of working ``df`` out again."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
