"""Session settings that the jobs are tuned for, and scratch-space lookup."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution (runtime broadcast choice,
# skewed-partition splitting, partition coalescing) and Arrow transfer for the
# few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "hhsurv",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings in RECOMMENDED_CONF."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by `spark.checkpoint.dir`.

    On a cluster that setting must name a shared file system, since executors
    read back what other executors wrote; a session without it is refused. A
    single-machine session (a `local` master, such as in tests) without the
    setting gets a folder of its own under the system temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder on a file system "
            "that every executor can read"
        )
    folder = configured or tempfile.mkdtemp(prefix="hhsurv-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write: `hhsurv.output.dir`, else the checkpoint folder."""
    configured = spark.conf.get("hhsurv.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/hhsurv-output"


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once as Parquet under the checkpoint folder.

    Columns are encoded and compressed there, so wide rows take a fraction of the
    disk that `checkpoint()` needs, and later steps read only the columns they use.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/hhsurv-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df, minimum: int | None = None):
    """Round-robin repartition a DataFrame that has fewer partitions than the cluster has cores.

    Small inputs (a file with one row group, a tiny shuffle) otherwise run a
    CPU-heavy stage in a single task. Inputs already split into enough
    partitions pass through unchanged. An explicit partition count is not
    coalesced by adaptive execution.
    """
    want = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
