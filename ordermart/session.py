"""Session settings and shared storage locations.

The warehouse relies on Spark's adaptive execution rather than hand-placed
hints: AQE coalesces small shuffle partitions, turns a join into a broadcast
join only after the build side has been materialised and measured below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, and splits skewed join
partitions.  ``configure`` sets those options (and nothing that changes
results), so it is safe to apply to a session someone else created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Options that only change how a plan executes, never what it returns.
EXECUTION_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Runtime broadcast only for build sides measured under 32 MB after a shuffle stage.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Ids are most of what tables hold, and snappy hardly shrinks them.
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply execution-only options to an existing session and return it."""
    for key, value in EXECUTION_OPTIONS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked options are left as the cluster set them
            pass
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ordermart") -> SparkSession:
    """A local session for tests and benchmarks; clusters bring their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in EXECUTION_OPTIONS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``; without that setting, the checkpoint folder
    already given to the Spark context.  If there is none and Spark runs in local mode, a fresh local
    folder is chosen, once per application.  On a cluster that is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ordermart/{name}-{uuid.uuid4().hex[:12]}"


# Key sets of up to so many rows are sent to all executors, where they take some 200 MB.
BROADCAST_KEYS = 2_000_000


def key_set(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` stored in a scratch folder and counted, as the right side of joins with large tables.

    Spark shuffles a large table before it has measured what the table is joined with.  Keys known to be
    few are broadcast instead, and the large table stays where it is; more keys are joined by a shuffle.
    """
    path, counted = scratch_path(keys.sparkSession, name), Observation()
    keys.observe(counted, F.count(F.lit(1)).alias("n_keys")).write.parquet(path)
    stored = keys.sparkSession.read.schema(keys.schema).parquet(path)
    return F.broadcast(stored) if counted.get["n_keys"] <= BROADCAST_KEYS else stored


def split_by_repeats(rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: rows whose key certainly occurs once, and all others.

    Hashes of the keys are counted, which runs at once.  All rows of a key lie in the same part; the second
    part may hold a few single rows whose hash equals that of another key.
    """
    hashed = F.xxhash64(*key)
    several = rows.groupBy(hashed.alias("_hash")).agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    several = key_set(several, "repeated-keys")
    return tuple(rows.join(several, hashed == F.col("_hash"), how) for how in ("left_anti", "left_semi"))
