"""Object listings of a file system or bucket as an inventory table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``(object_key, size_bytes, last_modified)`` of files under ``root``.

    Listing runs in Spark's file index (in parallel for many folders) and
    file contents are never read. Like every Spark file source it skips
    empty files and names starting with ``_`` or ``.``; an exact inventory of
    such objects needs the store's inventory manifest, read as a table.
    """
    base = root.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(base)
        .select("path", "length", "modificationTime")
    )
    key = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split(":", 1)[-1].lstrip("/")), "")
    out = files.select(
        key.alias("object_key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified")
    )
    return out.filter(F.col("object_key").startswith(prefix)) if prefix else out


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp"


def list_files_exact(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every file under ``root``, including empty files and names starting
    with ``_`` or ``.``, as ``(object_key, size_bytes, last_modified)``.

    Only the top level of ``root`` is listed here; the top-level folders are
    then listed recursively inside Spark tasks with PyArrow's file system
    (local paths, HDFS or object stores, as PyArrow supports them), so a
    large store is listed in parallel and no full listing passes through the
    Spark driver.
    """
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(_as_uri(root))
    base = base.rstrip("/")
    top = filesystem.get_file_info(pafs.FileSelector(base, recursive=False))
    entries = [(info.path, info.type == pafs.FileType.Directory) for info in top]
    uri = _as_uri(root)

    def list_part(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        task_fs, task_base = pafs.FileSystem.from_uri(uri)
        task_base = task_base.rstrip("/")
        for pdf in batches:
            rows = []
            for path, is_dir in zip(pdf["path"], pdf["is_dir"]):
                infos = (
                    task_fs.get_file_info(pafs.FileSelector(path, recursive=True))
                    if is_dir
                    else task_fs.get_file_info([path])
                )
                for info in infos:
                    if info.type == pafs.FileType.File:
                        rows.append((info.path[len(task_base) + 1:], info.size, info.mtime))
            yield pd.DataFrame(rows, columns=["object_key", "size_bytes", "last_modified"])

    # Several folders per task when the top level is wide.
    parts = max(1, min(len(entries), 4 * spark.sparkContext.defaultParallelism))
    listed = (
        spark.createDataFrame(entries or [("", False)], "path string, is_dir boolean")
        .filter(F.col("path") != "")
        .repartition(parts)
        .mapInPandas(list_part, LISTING_SCHEMA)
    )
    return listed.filter(F.col("object_key").startswith(prefix)) if prefix else listed


def _as_uri(root: str) -> str:
    return root if "://" in root else "file://" + (root if root.startswith("/") else "/" + root)
