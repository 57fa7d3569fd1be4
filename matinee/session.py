"""Spark session setup, checkpointing and shared scratch storage for all jobs."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Micro-batches and training iterations run many small queries. Reduce planning overhead by disabling
    # per-expression call site capture, shortening plan descriptions, and sharing and caching generated classes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "matinee", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only a local session without
    that setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="matinee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/matinee-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    Iterative jobs set ``free_shuffles`` to clean up upstream shuffle files immediately. Otherwise Spark keeps them
    until the next full garbage collection, by which time many iterations may have filled the executors' disks.
    """
    get_shared_dir(df.sparkSession)
    # Copy the plan so that no caller retains a reference to its shuffle dependencies.
    df_copy = df.select("*")
    checkpointed_df = df_copy.checkpoint()
    if free_shuffles:
        df_copy.rdd.cleanShuffleDependencies()
    return checkpointed_df


class Checkpoints:
    """Track temporary checkpoints, such as those of a single iteration, for later cleanup."""

    def __init__(self) -> None:
        self._made: list[DataFrame] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and clean up its upstream shuffle files."""
        self._made.append(checkpoint(df, free_shuffles=True))
        return self._made[-1]

    def release(self) -> None:
        """Delete the checkpoints created by ``add``. Spark's own cleanup is opt-in and its timing is unpredictable."""
        while self._made:
            checkpointed_df = self._made.pop()
            sc = checkpointed_df.sparkSession.sparkContext
            checkpoint_dir = (
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet to allow column pruning and predicate pushdown."""
    staging_dir = new_scratch_dir(df.sparkSession)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that are compute-heavy relative to their input size.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into a few long tasks.
    Use one task per slot, or ``spark.sql.shuffle.partitions`` if that is set higher.
    """
    return max(
        task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    )
