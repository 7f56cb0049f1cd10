"""Where jobs keep the tables they write: a folder shared by the whole cluster.

Executors can be lost at any time, so intermediate and side tables (reject
tables, stored stages, stream sinks and checkpoints) live under the folder
the cluster names in ``spark.checkpoint.dir``, never on a machine-local disk.
Each run takes a fresh sub-folder, so nothing a run finds is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/reelrank/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the files.

    They survive the loss of an executor, unlike a cached or locally checkpointed plan.
    The rows are computed once, and later joins know how large the table is.
    """
    path = run_dir(df.sparkSession, "tables")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per SparkContext.

    Operators that run NumPy kernels inside Arrow tasks pickle references to
    this package; the executors must be able to import it, as
    ``spark-submit --py-files`` would arrange.  The archive is built in
    memory and written to the shared folder, from where Spark distributes it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{run_dir(spark, 'pyfiles')}/reelrank.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
