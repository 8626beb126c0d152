"""The lake's layers on shared storage: raw, transform (dated snapshots) and refined marts.

Locations come from the caller. Jobs that need a place of their own for
intermediate tables, stream checkpoints or state versions take it under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.sources.readers import path_exists


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh folder of its own (as in tests); a cluster session must name one, since a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="changelake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/changelake/{job}-{uuid.uuid4().hex[:12]}"


def snapshot_path(root: str, table: str, run_date: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{table}/snapshot_date={dt.date.fromisoformat(str(run_date)).isoformat()}"


def write_snapshot(df: DataFrame, root: str, table: str, run_date: dt.date | str) -> str:
    """Replace the run date's snapshot of a table, leaving other dates as they are.

    The day's own folder is overwritten, so an empty snapshot clears the day
    instead of leaving the old rows behind.
    """
    path = snapshot_path(root, table, run_date)
    df.drop("snapshot_date").write.mode("overwrite").parquet(path)
    return path


def snapshot_dates(spark: SparkSession, root: str, table: str) -> list[dt.date]:
    """Dates for which a snapshot folder of the table exists, in order."""
    base = f"{root.rstrip('/')}/{table}"
    if not path_exists(spark, base):
        return []
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("snapshot_date="):
            out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
    return sorted(out)


def read_snapshot(spark: SparkSession, root: str, table: str, as_of: dt.date | str | None = None,
                  schema=None) -> DataFrame:
    """Exactly one snapshot of a table: the latest dated on or before ``as_of``.

    The date is chosen from folder names, so an empty snapshot is read as empty
    rather than falling back to an earlier day. Raises when there is none.
    """
    dates = snapshot_dates(spark, root, table)
    if as_of is not None:
        limit = dt.date.fromisoformat(str(as_of))
        dates = [d for d in dates if d <= limit]
    if not dates:
        raise FileNotFoundError(f"no snapshot of {table} under {root} on or before {as_of}")
    day = dates[-1]
    path = snapshot_path(root, table, day)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).withColumn("snapshot_date", F.lit(day))


def numbered(spark: SparkSession, path: str, name: str = "version") -> list[int]:
    """The numbers ``n`` of the entries ``name=n`` of a folder, in order."""
    if not path_exists(spark, path):
        return []
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [st.getPath().getName() for st in p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{name}="))


def publish_marts(marts: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Replace the marts of a folder in one step; returns their paths by name.

    They are written to a version folder of their own. A marker under ``<root>/published``,
    created last, makes readers turn to it, so they see all old marts or all new ones. Older
    versions stay, for readers that still use them.
    """
    root = root.rstrip("/")
    spark = next(iter(marts.values())).sparkSession
    version = max(numbered(spark, f"{root}/marts"), default=-1) + 1
    paths = {name: f"{root}/marts/version={version}/{name}" for name in marts}
    for name, df in marts.items():
        df.write.parquet(paths[name])
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published/version={version}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()
    return paths


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart as it was published last."""
    root = root.rstrip("/")
    versions = numbered(spark, f"{root}/published")
    if not versions:
        raise FileNotFoundError(f"no marts published under {root}")
    return spark.read.parquet(f"{root}/marts/version={versions[-1]}/{name}")
