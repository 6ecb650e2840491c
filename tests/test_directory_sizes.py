"""Catalog reports on hand-made entries: directory roll-ups (nested files, an empty directory,
a bare root) and file extensions."""

from feedlines.operators import files

ENTRY_SCHEMA = ("root string, parent string, name string, path string, kind string, "
                "depth int, size_bytes bigint")
ENTRIES = [
    ("/r", "/r", "top.txt", "/r/top.txt", "file", 1, 5),
    ("/r", "/r", "a", "/r/a", "dir", 1, None),
    ("/r", "/r/a", "x.txt", "/r/a/x.txt", "file", 2, 7),
    ("/r", "/r/a", "b", "/r/a/b", "dir", 2, None),
    ("/r", "/r/a/b", "y.txt", "/r/a/b/y.txt", "file", 3, 11),
    ("/r", "/r/a/b", "z.txt", "/r/a/b/z.txt", "file", 3, 0),
    ("/r", "/r", "empty", "/r/empty", "dir", 1, None),
    ("/s", "/s", "only", "/s/only", "dir", 1, None),
]


def test_sizes_roll_up_through_every_level(spark):
    entries = spark.createDataFrame(ENTRIES, ENTRY_SCHEMA)
    got = {r.path: (r.depth, r.n_files, r.total_bytes, r.n_subdirs)
           for r in files.directory_sizes(entries).collect()}
    assert got == {
        "/r": (0, 4, 23, 3), "/r/a": (1, 3, 18, 1), "/r/a/b": (2, 2, 11, 0),
        "/r/empty": (1, 0, 0, 0), "/s": (0, 0, 0, 1), "/s/only": (1, 0, 0, 0),
    }


def test_file_extensions_follow_the_last_dot(spark):
    names = [".hidden", "a.", "a.b.C", "README", "x.TXT", "y.txt", "..z"]
    entries = spark.createDataFrame(
        [("/r", "/r", n, f"/r/{n}", "file", 1, 1) for n in names], ENTRY_SCHEMA)
    got = {(r.extension, r.n_files) for r in files.file_extension_summary(entries).collect()}
    # A leading dot alone or a trailing dot gives no extension; case is folded.
    assert got == {("", 3), ("c", 1), ("txt", 2), ("z", 1)}
