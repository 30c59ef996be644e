"""Working directories under the shared directory configured by ``spark.checkpoint.dir``.

Results are read lazily from these directories, so they outlive the call that created them. They are all under
``<spark.checkpoint.dir>/wordtide/runs``; apply a retention policy to that path to clean them up.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wordtide.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the library's subdirectory of the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wordtide"


def make_unique_name(purpose: str) -> str:
    """Return a unique name suitable for a directory or a database."""
    return f"{purpose}_{uuid4().hex[:16]}"


def make_work_dir_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new working directory."""
    return f"{get_shared_dir(spark)}/runs/{make_unique_name(purpose)}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. ``options`` are passed to the Parquet writer.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the result also
    supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    output_path = make_work_dir_path(spark, "step")
    rows.write.options(**options).parquet(output_path)
    return spark.read.schema(rows.schema).parquet(output_path)
