"""Session settings and the shared folder for intermediate and job output.

Jobs that must cut lineage or store results write below the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are tuned for: adaptive execution coalesces small
# shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Keys that streams have seen outgrow an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``master=None`` keeps the submitter's."""
    builder = SparkSession.builder.config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="termsift-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, below the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "outputs", f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so a lost executor costs no recompute."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the checkpoint folder and read back.

    Computed once, where ``cut_lineage`` computes the last stage twice; the rows' order and partitions may change.
    """
    folder = new_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def attempt_id() -> str:
    """A new attempt name that sorts after every earlier one."""
    import time

    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_attempt(df: DataFrame, folder: str, **keys) -> str:
    """Write ``df`` as Parquet to a new ``[k=v/...]attempt=<id>`` folder below ``folder``.

    Nothing existing is removed.  Spark moves part files into place one by one
    and marks the folder with ``_SUCCESS`` last; readers take the newest attempt
    so marked, so a rerun replaces a stopped one instead of adding to it.
    """
    parts = [f"{k}={v}" for k, v in keys.items()] + [f"attempt={attempt_id()}"]
    path = os.path.join(folder, *parts)
    df.write.mode("errorifexists").parquet(path)
    return path


def finished_attempts(spark: SparkSession, folder: str, keys=()) -> list[str]:
    """The newest finished attempt below ``folder`` for each value of ``keys``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path("/".join([folder, *[f"{k}=*" for k in keys], "attempt=*", "_SUCCESS"]))
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    newest: dict[str, str] = {}
    for attempt in sorted(m.getPath().getParent().toString() for m in marks):
        newest[attempt.rpartition("/")[0]] = attempt
    return list(newest.values())


def read_latest(spark: SparkSession, folder: str, keys=()) -> DataFrame:
    """The newest finished attempt of ``folder`` (per ``keys``), read as one table."""
    attempts = finished_attempts(spark, folder, keys)
    if not attempts:
        raise FileNotFoundError(f"no finished output in {folder}")
    return spark.read.option("basePath", folder).parquet(*attempts).drop("attempt")
