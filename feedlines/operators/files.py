"""File-service jobs over a file catalog and the service's request log.

The catalog has one row per directory or regular file below a served root:
``root, parent, name, path, kind ('dir' | 'file'), depth (1 = directly in root), size_bytes,
modified_at``. Requests are ``request_id, received_at, method, root, name, correlation_id``;
a redelivered request repeats its whole row, so requests are made unique by request_id.
Names match exactly: case, blanks and code points matter, and a name is never a pattern
or a path.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlines.functions.ordering import top_rows

FOUND = "Exists!"  # answer of the find call when the file exists
NOT_FOUND = "File not found."  # answer of the find call otherwise


def files_only(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("kind") == "file")


def list_files(entries: DataFrame) -> DataFrame:
    """Regular files directly inside each root: root, name."""
    return files_only(entries).filter(F.col("depth") == 1).select("root", "name")


def list_files_recursive(entries: DataFrame) -> DataFrame:
    """Every regular file at any depth: root, path, name, depth, size_bytes, modified_at."""
    return files_only(entries).select("root", "path", "name", "depth", "size_bytes",
                                      "modified_at")


def unique_requests(requests: DataFrame, methods: list[str]) -> DataFrame:
    """Requests with one of ``methods`` (exact text), one row per request_id."""
    return requests.filter(F.col("method").isin(methods)).dropDuplicates(["request_id"])


def answer_get_file(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Status of each find request: 'Exists!' when a file of that exact name is anywhere
    under the request's root, else 'File not found.'.

    Requests without a usable name are answered without a join; the rest join the distinct
    (root, name) pairs of files, so a name repeated in many directories adds one row, and a
    name asked for very often is split by adaptive skew-join handling.
    """
    named = F.col("name").isNotNull() & (F.col("name") != "")
    with_name = requests.filter(named)
    without_name = requests.filter(~named | F.col("name").isNull())
    catalog = files_only(entries).select("root", "name").distinct().withColumn(
        "_found", F.lit(True))
    looked_up = with_name.join(catalog, ["root", "name"], "left").select(
        "request_id", "root", "name",
        F.when(F.col("_found"), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)).alias("status"))
    unanswerable = without_name.select("request_id", "root", "name",
                                       F.lit(NOT_FOUND).alias("status"))
    return looked_up.unionByName(unanswerable)


def find_files(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """One answer per distinct get_file request: request_id, root, name, status."""
    return answer_get_file(unique_requests(requests, ["get_file"])
                           .select("request_id", "root", "name"), entries)


def most_requested_missing_names(requests: DataFrame, entries: DataFrame,
                                 k: int = 20) -> DataFrame:
    """The ``k`` names most often requested but not found, across roots."""
    answers = find_files(requests, entries)
    missing = answers.filter((F.col("status") == NOT_FOUND) & F.col("name").isNotNull())
    # find_files answers each request_id once, so counting rows counts distinct requests and
    # lets every task add up its share of a popular name before the shuffle.
    counts = missing.groupBy("name").agg(F.count("*").alias("n_requests"))
    ranked = top_rows(counts, [F.col("n_requests").desc(), F.col("name").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "name", "n_requests")


def duplicate_file_names(entries: DataFrame) -> DataFrame:
    """File names found in two or more directories of the same root, with total bytes."""
    per_name = files_only(entries).groupBy("root", "name").agg(
        F.count_distinct("parent").alias("n_dirs"),
        F.sum("size_bytes").alias("total_bytes"))
    return per_name.filter(F.col("n_dirs") >= 2)


def _ancestors(entries: DataFrame) -> DataFrame:
    """One row per (entry, directory above it): the root and every directory prefix of the
    entry's path that lies below the root."""
    rel = F.substring(F.col("path"), F.length("root") + 2, 1 << 30)
    parts = F.split(rel, "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(0), F.col("depth") - 1),
        lambda i: F.when(i == 0, F.col("root")).otherwise(
            F.concat_ws("/", F.col("root"), F.array_join(F.slice(parts, 1, i), "/"))),
    )
    return entries.select("*", F.explode(prefixes).alias("ancestor"))


def _directories(entries: DataFrame) -> DataFrame:
    """Every directory and every root: root, path, depth."""
    roots = entries.select("root").distinct().select(
        "root", F.col("root").alias("path"), F.lit(0).alias("depth"))
    return entries.filter(F.col("kind") == "dir").select("root", "path", "depth").unionByName(roots)


def directory_sizes(entries: DataFrame) -> DataFrame:
    """For every directory and every root: files and bytes beneath it at any depth, and the
    number of directories beneath it.

    Each entry is exploded into its at most ``depth`` ancestors and the rows are added up per
    ancestor; trees are a bounded number of levels deep, so the explosion is bounded too.
    """
    is_file = F.col("kind") == "file"
    totals = _ancestors(entries.filter(F.col("depth") >= 1)).groupBy("ancestor").agg(
        F.count(F.when(is_file, 1)).alias("n_files"),
        F.coalesce(F.sum(F.when(is_file, F.col("size_bytes"))), F.lit(0)).alias("total_bytes"),
        F.count(F.when(F.col("kind") == "dir", 1)).alias("n_subdirs"),
    )
    every_dir = _directories(entries)
    joined = every_dir.join(totals, every_dir["path"] == totals["ancestor"], "left")
    return joined.select(
        "root", "path", F.col("depth").cast("int"),
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"),
        F.coalesce("n_subdirs", F.lit(0)).alias("n_subdirs"),
    )


def stale_directories(entries: DataFrame, unchanged: timedelta = timedelta(days=730)) -> DataFrame:
    """Whole directories without a newer file, to archive: root, path, n_files, total_bytes, last_modified.

    All files beneath such a directory were modified more than ``unchanged`` before the newest file of
    the catalog. A file without a time may be new. Only the topmost of nested directories are given.
    """
    stored = files_only(entries)
    newest = stored.agg(F.max(F.unix_micros("modified_at"))).scalar()
    totals = _ancestors(stored).groupBy("ancestor").agg(
        F.count("*").alias("n_files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
        F.max("modified_at").alias("last_modified"), F.count("modified_at").alias("_dated"))
    old = totals.where((F.col("_dated") == F.col("n_files")) & (
        F.unix_micros("last_modified") < newest - unchanged // timedelta(microseconds=1)))
    stale = _directories(entries).join(old.withColumnRenamed("ancestor", "path"), "path")
    nested = _ancestors(stale.where("depth > 0").select("root", "path", "depth")).join(
        stale.select(F.col("path").alias("ancestor")), "ancestor", "left_semi")
    return stale.join(nested.select("path"), "path", "left_anti").select(
        "root", "path", "n_files", "total_bytes", "last_modified")


def file_extension(name) -> F.Column:
    """Lower-cased text after the last '.', or '' when that '.' is first or last (or absent)."""
    n = F.col(name) if isinstance(name, str) else name
    tail = F.substring_index(n, ".", -1)
    dot_at = F.length(n) - F.length(tail)  # 1-based position of the last '.', 0 when none
    return F.when((dot_at > 1) & (dot_at < F.length(n)), F.lower(tail)).otherwise(F.lit(""))


def file_extension_summary(entries: DataFrame) -> DataFrame:
    """Per (root, extension): number of files and total bytes."""
    return files_only(entries).groupBy("root", file_extension("name").alias("extension")).agg(
        F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))


#: Characters that a suggested name may differ in. Names are cut into two parts more than that, so
#: two of the parts are the same in both names.
MOST_EDITS = 2
_PARTS = MOST_EDITS + 2


def _key_choices(edits: int) -> list[tuple[int, int, int, int, int]]:
    """Pairs of parts to look up in a name: one, other, how far each has moved, and the change in length.

    Every edit lies in one part. The first two parts without one are enough to find a name, so each part
    before them holds an edit, and only the edits that are left can move or lengthen anything else.
    """
    def moves(parts: int, edited: bool = True) -> list[tuple[int, int]]:
        """What ``parts`` parts can add to the length, with the edits it takes."""
        fewest = parts if edited else 0
        return [(move, max(fewest, abs(move))) for move in (range(-edits, edits + 1) if parts else (0,))]

    return [(i, j, before, before + between, before + between + after)
            for i in range(_PARTS) for j in range(i + 1, _PARTS)
            for before, a in moves(i) for between, b in moves(j - i - 1)
            for after, c in moves(_PARTS - 1 - j, edited=False) if a + b + c <= MOST_EDITS]


def _with_name_keys(names: DataFrame, column: str, edits: int) -> DataFrame:
    """Each name once for every key (``_key``) that it has. Names ``edits`` apart share one at least.

    A key stands for a length, and two parts of a name of that length. Few names make many keys, so names
    are dealt to all tasks first.
    """
    choices = _key_choices(edits)

    @F.udf("array<string>", useArrow=True)
    def keys(name: str) -> list[str]:
        found = set()
        for one, other, first, second, longer in choices:
            length = len(name) + longer
            starts = [length * n // _PARTS - moved for n, moved in ((one, first), (other, second))]
            ends = [length * (n + 1) // _PARTS - moved for n, moved in ((one, first), (other, second))]
            if length >= 0 and min(starts) >= 0 and max(ends) <= len(name):
                parts = "/".join(name[start:end] for start, end in zip(starts, ends))
                found.add(f"{length}/{one}{other}/{parts}")
        return list(found)

    spread = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select("*", F.explode(keys(F.lower(column))).alias("_key")).withColumn("_key", F.xxhash64("_key"))


def suggest_file_names(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """The existing names closest to each requested name that isn't found: root, name, suggestion, distance.

    ``distance`` counts the characters to insert, delete or replace once both names are in lower case.
    Names at the smallest distance are suggested, if that is at most ``MOST_EDITS``. Only names that
    share a key are compared, so a request meets few of a directory's files.
    """
    missing = find_files(requests, entries).where((F.col("status") == NOT_FOUND) & F.col("name").isNotNull())
    asked = missing.select("root", "name").distinct()
    stored = files_only(entries).select("root", F.col("name").alias("suggestion")).distinct()
    # Merged at any size: keys are many times the names, too many to send all of them to every task.
    met = _with_name_keys(asked, "name", MOST_EDITS).hint("merge").join(
        _with_name_keys(stored, "suggestion", 0), ["root", "_key"])
    near = met.select("root", "name", "suggestion", F.levenshtein(
        F.lower("name"), F.lower("suggestion"), MOST_EDITS).alias("distance"))
    close = near.where("distance >= 0").distinct()
    place = F.rank().over(Window.partitionBy("root", "name").orderBy("distance"))
    return close.withColumn("_place", place).where("_place = 1").drop("_place")
