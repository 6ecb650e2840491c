"""Reading and writing single files on any storage, from within tasks."""

from __future__ import annotations

import io
import posixpath

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it.

    Only the store's own address is parsed as a URI: names may hold spaces, '%' and '#'.
    """
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition("://")
    store, _, inner = rest.partition("/")
    filesystem, base = fs.FileSystem.from_uri(f"{scheme}://{store}/")
    return filesystem, f"{base.rstrip('/')}/{inner}"


def open_to_read(path: str) -> io.BufferedReader:
    filesystem, inner = locate(path)
    return io.BufferedReader(filesystem.open_input_file(inner), 1 << 20)


def open_to_write(path: str):
    """An output stream that replaces the file; missing folders are made."""
    filesystem, inner = locate(path)
    filesystem.create_dir(posixpath.dirname(inner), recursive=True)
    return filesystem.open_output_stream(inner)


def path_below(path: Column, root: str) -> Column:
    """The relative path of a file below the folder ``root``; its name if ``root`` is the file."""
    bare = F.regexp_replace(path, _SCHEME, "")
    inner = F.regexp_replace(F.lit(root.rstrip("/")), _SCHEME, "")
    below = F.substring(bare, F.length(inner) + 2, F.length(bare))
    return F.when(below == "", F.substring_index(bare, "/", -1)).otherwise(below)


def input_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file at or below ``root``, as Spark finds inputs: source (relative path), path, size_bytes.

    Files whose names start with '_' or '.' are no inputs. No content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select(path_below(F.col("path"), root).alias("source"), "path", F.col("length").alias("size_bytes"))
