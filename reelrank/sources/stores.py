"""Stored tables: sample store, parameter-keyed stages and versioned snapshots.

Everything is Parquet in a folder every executor can reach.  Writers never
overwrite: a stage or a snapshot version is a new folder, and readers pick
what to read by name, so a failed run leaves nothing half-replaced.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.samples import sample_rows, well_formed


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def input_state(spark: SparkSession, folder: str, tables: list[str]) -> str:
    """A digest of the names, sizes and times of the files of ``tables``; it changes when they do."""
    jvm = spark.sparkContext._jvm
    files = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append((table, file.getPath().getName(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(files)).encode("utf-8")).hexdigest()


# --- sample store -------------------------------------------------------------------


SAMPLE_EVENTS = (
    "user_idx bigint, position int, history_items array<bigint>, history_categories array<bigint>, top_interests array<bigint>,"
    " slots array<struct<slot: int, item_idx: bigint, category_idx: bigint, year_idx: bigint, target: bigint>>, table string, split string"
)


def write_samples(events: DataFrame, path: str, length: int = 20) -> None:
    """Write the samples of ``events`` by split, well-formed ones to the table ``samples``, others to ``rejects``.

    One pass writes both, and an event's samples stay together, so that its history is stored once.
    """
    def part(table: str, keep: Callable[[Column], Column]) -> Column:
        return F.struct(F.lit(table).alias("table"), F.filter("slots", keep).alias("slots"))

    ok = lambda slot: well_formed(slot, length)
    parts = F.explode(F.array(part("samples", ok), part("rejects", lambda slot: ~ok(slot)))).alias("part")
    rows = events.select("*", parts).where(F.size("part.slots") > 0)
    rows.select(*(c for c in events.columns if c != "slots"), "part.slots", "part.table").write.mode("errorifexists").partitionBy("table", "split").parquet(path)


def read_samples(spark: SparkSession, path: str, split: str | None = None, table: str = "samples") -> DataFrame:
    """Stored samples with ``target`` as ``label``; one split reads one partition."""
    df = spark.read.schema(SAMPLE_EVENTS).parquet(path).where(F.col("table") == table)
    if split is not None:
        df = df.where(F.col("split") == split)
    return sample_rows(df).withColumnRenamed("target", "label")


# --- parameter-keyed stages --------------------------------------------------------------


def stage_key(name: str, params: dict) -> str:
    blob = json.dumps({"stage": name, **params}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()[:24]


def materialize(spark: SparkSession, root: str, name: str, params: dict, build) -> tuple[DataFrame, bool]:
    """Rows of stage ``name`` for ``params``: stored ones when present, else built and stored.

    Returns the rows and whether this call stored them.  ``params`` must name
    every input that changes the result, ``input_state`` included.
    """
    path = f"{root.rstrip('/')}/{name}/{stage_key(name, params)}"
    done = finished_attempts(spark, path)
    target = done[0] if done else new_attempt(path)
    if not done:
        build().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target), not done


def new_attempt(path: str) -> str:
    """A folder of its own for one write, so that an unfinished one blocks no later run."""
    return f"{path}/{uuid.uuid4().hex}"


def finished_attempts(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """The folders in ``path`` that hold ``marker``, which a write leaves at its end."""
    attempts = (f"{path}/{name}" for name in sorted(list_dirs(spark, path)))
    return [a for a in attempts if path_exists(spark, f"{a}/{marker}")]


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the part ``path`` of a table and return it as stored; a part that is complete stays as it is."""
    done = finished_attempts(df.sparkSession, path)
    target = done[0] if done else new_attempt(path)
    if not done:
        df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The complete parts of a table in ``folder``, each written by :func:`write_once`."""
    parts = (finished_attempts(spark, f"{folder}/{part}") for part in list_dirs(spark, folder))
    paths = [done[0] for done in parts if done]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


# --- versioned snapshots ------------------------------------------------------------------


def merge_snapshot(snapshot: DataFrame | None, updates: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """Latest version per key wins; merging batch by batch equals merging all at once.

    ``version`` columns order the updates; a snapshot row keeps its version
    columns, so the merge is associative and commutative.
    """
    rows = updates if snapshot is None else snapshot.unionByName(updates)
    cols = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct(*version))
    return rows.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")


def next_version(spark: SparkSession, root: str, name: str) -> int:
    versions = [int(d.split("=")[1]) for d in list_dirs(spark, f"{root}/model={name}") if d.startswith("version=")]
    return max(versions, default=0) + 1


def save_version(table: DataFrame, root: str, name: str) -> int:
    """Store a table, like a model's weights, under ``name`` and its next version number."""
    version = next_version(table.sparkSession, root, name)
    table.write.mode("errorifexists").parquet(f"{root}/model={name}/version={version}")
    return version


def versions(spark: SparkSession, root: str) -> DataFrame:
    """``model, version, is_latest`` of all that is stored in ``root``."""
    found = [
        (model.split("=")[1], int(version.split("=")[1]))
        for model in list_dirs(spark, root)
        for version in list_dirs(spark, f"{root}/{model}")
    ]
    last = {model: max(v for m, v in found if m == model) for model, _ in found}
    return spark.createDataFrame([(m, v, v == last[m]) for m, v in found], "model string, version bigint, is_latest boolean")


def load_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The table saved as ``version`` of ``name``, by default the latest."""
    return spark.read.parquet(f"{root}/model={name}/version={version or next_version(spark, root, name) - 1}")
