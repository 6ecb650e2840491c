"""Walking directory trees on storage into a catalog table, one level per pass.

Each pass hands the directories found so far to the executors, which list them in parallel
(``mapInPandas``) and return their children. The children of every level are written as a
table under the output folder before the next pass reads them back, which keeps each pass's
lineage short: a lost executor costs one level, not the walk.

Local paths are listed with ``os.scandir`` without following symbolic links; other URIs with
``pyarrow.fs``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlines.session import join_path

CATALOG_SCHEMA = ("root string, parent string, path string, name string, kind string, "
                  "depth int, size_bytes bigint, modified_at timestamp")
_COLUMNS = ["root", "parent", "path", "name", "kind", "depth", "size_bytes", "modified_at"]
_BATCH_ROWS = 10_000


def _time(entry: os.DirEntry) -> datetime:
    return datetime.fromtimestamp(entry.stat(follow_symlinks=False).st_mtime, UTC)


def _list_local(directory: str):
    with os.scandir(directory) as entries:
        for entry in entries:
            if entry.is_dir(follow_symlinks=False):
                yield entry.name, "dir", None, _time(entry)
            elif entry.is_file(follow_symlinks=False):
                yield entry.name, "file", entry.stat(follow_symlinks=False).st_size, _time(entry)


def _list_remote(directory: str):
    from pyarrow import fs

    # Only the store's own address is parsed as a URI: names may hold spaces, '%' and '#'.
    scheme, _, rest = directory.partition("://")
    store, _, path = rest.partition("/")
    filesystem, base = fs.FileSystem.from_uri(f"{scheme}://{store}/")
    selector = fs.FileSelector(f"{base.rstrip('/')}/{path}", recursive=False)
    for info in filesystem.get_file_info(selector):
        if info.type == fs.FileType.Directory:
            yield info.base_name, "dir", None, info.mtime
        elif info.type == fs.FileType.File:
            yield info.base_name, "file", info.size, info.mtime


def list_directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The children of each (root, path, depth) directory, in bounded batches."""
    rows: list[tuple] = []
    for batch in batches:
        for root, directory, depth in batch[["root", "path", "depth"]].itertuples(index=False):
            local = directory[len("file://"):] if directory.startswith("file://") else directory
            lister = _list_local(local) if "://" not in local else _list_remote(directory)
            for name, kind, size, modified_at in lister:
                rows.append((root, directory, f"{directory}/{name}", name, kind,
                             int(depth) + 1, size, modified_at))
                if len(rows) >= _BATCH_ROWS:
                    yield _frame(rows)
                    rows = []
    if rows:
        yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_COLUMNS)
    frame["depth"] = frame["depth"].astype("int32")
    frame["size_bytes"] = frame["size_bytes"].astype("Int64")
    frame["modified_at"] = pd.to_datetime(frame["modified_at"], utc=True)
    return frame


def walk_trees(spark: SparkSession, roots: Sequence[str] | DataFrame, output: str,
               max_depth: int | None = None) -> DataFrame:
    """Catalog every directory and regular file below each root.

    ``roots`` is a list of directory paths or a DataFrame with a ``root`` column. Levels are
    written to ``<output>/level=<k>``; the result is this walk's levels read back, with root, parent, path,
    name, kind ('dir' or 'file'), depth (1 = directly in the root), size_bytes (NULL for
    directories) and modified_at. Deeper levels that an earlier walk left there are not read.
    """
    if isinstance(roots, DataFrame):
        level = roots.select(F.col("root").cast("string")).distinct()
    else:
        level = spark.createDataFrame([(r,) for r in roots], "root string")
    level = level.select("root", F.col("root").alias("path"), F.lit(0).alias("depth"))
    parallelism = spark.sparkContext.defaultParallelism
    depth, written = 0, []
    while max_depth is None or depth < max_depth:
        children = level.repartition(parallelism).mapInPandas(list_directories, CATALOG_SCHEMA)
        target = join_path(output, f"level={depth + 1}")
        children.write.mode("overwrite").parquet(target)
        written.append(target)
        depth += 1
        level = (spark.read.parquet(target).filter(F.col("kind") == "dir")
                 .select("root", "path", "depth"))
        if level.isEmpty():
            break
    if not written:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(*written)
