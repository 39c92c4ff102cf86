"""Where tables live and how they are written so that a stopped job never leaves half a table.

Published tables (silver, gold, metrics) are written as versions: ``<root>/<name>/v<stamp>-<id>``.
A version counts only once Spark's committer has written its ``_SUCCESS`` marker, so readers
never see a partly written table; a rerun simply writes a newer version.

Bronze tables are append-only sets of batches. Each landing writes its batches into a folder of its
own, ``<root>/<name>/_write=<stamp>-<id>``, and then names those that landed in a small file in
``<root>/<name>/_landed``. Readers take only named batches, so each is all-or-nothing; no data is moved,
which object stores cannot do in one step. Batches named before are skipped, which makes landing
idempotent and restartable. The batches of one landing share its files, so thousands of small ones make
no more files than one large one. Only where a batch's rows are divided further does each batch have a
folder of its own, ``batch_id=<n>``, and an empty file ``batch_id=<n>@<stamp>-<id>`` as its mark.

All file-system calls go through Hadoop's ``FileSystem`` so the same code runs on HDFS, object
stores or a local disk.
"""

from __future__ import annotations

import json
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"
WRITE_PREFIX = "_write="
MARKS_DIR = "_landed"
VERSION_PREFIX = "v"


# --------------------------------------------------------------------------------------------
# Work folder
# --------------------------------------------------------------------------------------------


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Only when neither the setting nor the context's checkpoint folder is given (a local
    session, as in tests) does this create a private temporary folder and register it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        # The context keeps the folder below.
        path = tempfile.mkdtemp(prefix="lapis-checkpoints-")
    # DataFrame.checkpoint needs the context to know the folder too.
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run's tables."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{checkpoint_root(spark)}/lapis/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


# --------------------------------------------------------------------------------------------
# Hadoop file system access
# --------------------------------------------------------------------------------------------


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs = _fs(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(_path(spark, src), _path(spark, dst)))


# --------------------------------------------------------------------------------------------
# Published (replaced) tables
# --------------------------------------------------------------------------------------------


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of a published table, or None."""
    table_dir = f"{root}/{name}"
    names = sorted((n for n in list_dirs(spark, table_dir) if n.startswith(VERSION_PREFIX)), reverse=True)
    committed = (n for n in names if exists(spark, f"{table_dir}/{n}/{SUCCESS_MARKER}"))
    return next((f"{table_dir}/{n}" for n in committed), None)


def publish_table(
    df: DataFrame, root: str, name: str, partition_by: list[str] | None = None
) -> str:
    """Replace a published table all-or-nothing by writing a new committed version.

    Returns the version's path. Readers switch to it only when the write has committed.
    """
    spark = df.sparkSession
    # Zero-padded nanosecond stamp: versions sort by creation time.
    version = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_published(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read the newest committed version of a published table.

    With ``schema`` (the schema it was written with) no file footer is read to infer it.
    """
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return read_version(spark, path, schema)


def read_version(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one committed version folder, with its known schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


# --------------------------------------------------------------------------------------------
# Bronze batches
# --------------------------------------------------------------------------------------------


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Put a small file in place with all its text at once; its draft's name begins with ``_``."""
    draft = f"{folder}/_{name}"
    out = _fs(spark, draft).create(_path(spark, draft), False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not _rename(spark, draft, f"{folder}/{name}"):
        raise OSError(f"could not put {name} in place")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    source = _fs(spark, path).open(_path(spark, path))
    try:
        return _jvm(spark).org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def _landings(spark: SparkSession, root: str, name: str) -> tuple[dict[str, str], set[str]]:
    """The folder of every landed part, by the part's name, and the folders all of whose rows count.

    Where two landings at the same time marked the same part, the first one's counts for all readers.
    """
    table_dir, marks = f"{root}/{name}", []
    for mark in list_names(spark, f"{table_dir}/{MARKS_DIR}"):
        if mark.startswith((".", "_")):
            continue
        if mark.endswith(".json"):
            found = json.loads(read_text(spark, f"{table_dir}/{MARKS_DIR}/{mark}"))
            folder = f"{table_dir}/{WRITE_PREFIX}{found['write']}"
            marks.append((found["write"], [(part, folder) for part in found["parts"]], found["whole"]))
        elif "@" in mark:
            part, _, write = mark.partition("@")
            marks.append((write, [(part, f"{table_dir}/{WRITE_PREFIX}{write}/{part.replace(',', '/')}")], True))
    folders: dict[str, str] = {}
    whole = set()
    for _, parts, complete in sorted(marks):
        if complete and not any(part in folders for part, _ in parts):
            whole.update(folder for _, folder in parts)
        for part, folder in parts:
            folders.setdefault(part, folder)
    return folders, whole


def part_folders(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The folder of every landed part of a bronze table, by the part's name, as ``batch_id=1,epoch=2``.

    Parts that landed together share a folder, unless they were divided further.
    """
    return _landings(spark, root, name)[0]


def landed_parts(spark: SparkSession, root: str, name: str, cols: Sequence[str]) -> list[tuple[int, ...]]:
    """Values of ``cols`` for every landed part of a bronze table."""
    parts = (dict(c.split("=", 1) for c in part.split(",")) for part in part_folders(spark, root, name))
    return sorted({tuple(int(part[c]) for c in cols) for part in parts if part.keys() >= set(cols)})


def landed_batches(spark: SparkSession, root: str, name: str, batch_col: str = "batch_id") -> list[int]:
    """Batch ids already landed in a bronze table."""
    return [key for key, in landed_parts(spark, root, name, (batch_col,))]


def _written_parts(spark: SparkSession, path: str, cols: Sequence[str]) -> list[tuple[int, ...]]:
    """Values of ``cols`` for every part that one landing wrote."""
    found: list[tuple[tuple[int, ...], str]] = [((), path)]
    for col in cols:
        found = [
            ((*key, int(d.split("=", 1)[1])), f"{folder}/{d}")
            for key, folder in found for d in list_dirs(spark, folder) if d.startswith(f"{col}=")
        ]
    return sorted(key for key, _ in found)


def land_parts(
    df: DataFrame, root: str, name: str, cols: Sequence[str],
    on_part: Callable[[tuple[int, ...]], None] | None = None, within: Sequence[str] = (),
) -> list[tuple[int, ...]]:
    """Append parts, told apart by the columns ``cols``, to a bronze table; each lands whole or not at all.

    Rows of parts already present are skipped, so calling this again after a stop lands only what is
    missing. One Spark job writes all new parts, which are then marked as landed: all at once, or one by
    one if ``on_part`` is given, which is called after each. Returns the parts landed by this call. A
    part's rows are divided further, into folders, by the columns ``within``.
    """
    spark = df.sparkSession
    table_dir = f"{root}/{name}"
    done = landed_parts(spark, root, name, cols)
    todo = df
    if done:
        done_df = spark.createDataFrame(done, T.StructType([T.StructField(c, T.LongType()) for c in cols]))
        todo = df.join(done_df, list(cols), "left_anti")
    write = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path, marks = f"{table_dir}/{WRITE_PREFIX}{write}", f"{table_dir}/{MARKS_DIR}"
    if within:
        todo.write.mode("errorifexists").partitionBy(*cols, *within).parquet(path)
        written = _written_parts(spark, path, cols)
    else:
        # A part's rows lie together in each file, so that readers of one part can skip the others.
        todo.sortWithinPartitions(*cols).write.mode("errorifexists").parquet(path)
        keys = spark.read.schema(T.StructType([todo.schema[c] for c in cols])).parquet(path)
        written = sorted(tuple(int(v) for v in row) for row in keys.distinct().collect())
    done = set(landed_parts(spark, root, name, cols))
    new = [key for key in written if key not in done]  # the rest landed meanwhile, by another call
    part = lambda key: ",".join(f"{c}={v}" for c, v in zip(cols, key))
    if not within and on_part is None:
        if new:
            mark = {"write": write, "parts": [part(key) for key in new], "whole": len(new) == len(written)}
            write_text(spark, marks, f"{write}.json", json.dumps(mark))
        return new
    landed = []
    for k, key in enumerate(new):
        if within:
            mark = f"{marks}/{part(key)}@{write}"
            _fs(spark, mark).create(_path(spark, mark), False).close()
        else:
            write_text(spark, marks, f"{write}.{k}.json", json.dumps({"write": write, "parts": [part(key)], "whole": len(written) == 1}))
        landed.append(key)
        if on_part is not None:
            on_part(key)
    return landed


def land_batches(
    df: DataFrame,
    root: str,
    name: str,
    batch_col: str = "batch_id",
    on_batch: Callable[[int], None] | None = None,
    within: Sequence[str] = (),
) -> list[int]:
    """Append batches to a bronze table, as :func:`land_parts` does; returns the ids that landed."""
    hook = None if on_batch is None else lambda key: on_batch(key[0])
    return [key for key, in land_parts(df, root, name, (batch_col,), hook, within)]


def read_bronze(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    latest_only: bool = False,
    batch_col: str = "batch_id",
) -> DataFrame:
    """Read every landed batch of a bronze table with its explicit schema.

    An absent table reads as empty. With ``latest_only`` only the batch holding the most recent
    ``ingested_at`` is read (ties go to the greater batch id).
    """
    folders, whole = _landings(spark, root, name)
    if not folders:
        return spark.createDataFrame([], schema)
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = schema.fieldNames()
    shared = {f for f in folders.values() if f.rpartition("/")[2].startswith(WRITE_PREFIX)}
    found = []
    if own := [f for f in folders.values() if f not in shared]:
        found.append(spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*own).select(*names))
    if shared & whole:
        found.append(spark.read.schema(schema).parquet(*sorted(shared & whole)).select(*names))
    for folder in sorted(shared - whole):  # a landing that was stopped, or overtaken by another
        parts = [dict(c.split("=", 1) for c in part.split(",")) for part, f in folders.items() if f == folder]
        cols = list(parts[0])
        keys = T.StructType([T.StructField(c, T.LongType()) for c in cols])
        rows = spark.read.schema(T.StructType([*schema.fields, *(f for f in keys if f.name not in names)])).parquet(folder)
        marked = spark.createDataFrame([tuple(int(p[c]) for c in cols) for p in parts], keys)
        found.append(rows.join(marked, cols, "left_semi").select(*names))
    df = reduce(DataFrame.unionByName, found)
    if latest_only:
        from lapis.operators.quality import latest_batch

        df = latest_batch(df)
    return df


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one landed table stored as ``<source_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# --------------------------------------------------------------------------------------------
# Dimension-sized sides of joins
# --------------------------------------------------------------------------------------------


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a dimension-sized frame and broadcast it only when its size is checked.

    The frame is checkpointed into the shared checkpoint folder (cutting its lineage, so a lost
    executor does not recompute it), counted, and hinted for broadcast only when it has at most
    ``max_rows`` rows. A larger frame is returned as is and joins by shuffle, where adaptive
    execution splits skewed keys.
    """
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint(eager=True)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


__all__ = [
    "broadcast_if_small",
    "checkpoint_root",
    "current_version",
    "exists",
    "land_batches",
    "land_parts",
    "landed_batches",
    "landed_parts",
    "list_dirs",
    "list_names",
    "new_work_root",
    "part_folders",
    "publish_table",
    "read_bronze",
    "read_published",
    "read_table",
    "read_text",
    "write_text",
]
