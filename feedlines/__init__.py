"""feedlines: analytics over comma-separated record feeds and file-service logs on Apache Spark.

The library turns raw text feeds (payroll lines, stock quotes, movie ratings, prose) into typed
DataFrames and answers the classic grouped questions about them: means and counts per key, the
extreme dates of each stock, stable stocks, black days, busiest and best-rated days, the best and
worst movie per genre, and word counts, along with trends, gaps, cohorts and approximate
statistics. It also catalogs and looks up files on shared storage and serves the file-service
request queue, all with Spark's public DataFrame and Structured Streaming APIs.

Modules:

- ``feedlines.sources``: reading line tables and text files, parsing records, copying datasets,
  walking directory trees, writing key/value output.
- ``feedlines.functions``: column-level rules (number and date grammars, exact ratio ordering,
  word splitting and normalisation).
- ``feedlines.operators``: the analytical jobs, as lazy ``DataFrame -> DataFrame`` functions.
- ``feedlines.streaming``: the same jobs kept current over arriving data.
- ``feedlines.plans``: named jobs that read a folder of tables and return or write results.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that Python workers can run the pandas
    functions of these jobs even where the package is only importable on the driver."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
