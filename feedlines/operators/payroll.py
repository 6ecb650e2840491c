"""Payroll jobs over salary records (seq, employee_id, sector, salary, year).

Every job groups by keys exactly as written: ids are text ('07' and '7' are two employees) and
a sector with a leading blank is a sector of its own. Repeated lines count every time.
Aggregations are plain ``groupBy`` plans, so Spark combines partial results inside each task
before the shuffle and a hot sector never moves whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlines.functions.aggregates import exact_sum, mean
from feedlines.functions.ordering import ratio_key, top_rows
from feedlines.functions.rules import integer_value

HLL_LG_K = 14  # HLL sketch size: 2**14 slots, about 0.8% relative standard error.
QUANTILE_ACCURACY = 10_000  # percentile_approx: rank error at most n / 10000.


def avg_salary_by_sector(records: DataFrame) -> DataFrame:
    """Mean salary of each sector: sector, avg_salary."""
    return records.groupBy("sector").agg(mean("salary").alias("avg_salary"))


def avg_salary_by_employee(records: DataFrame) -> DataFrame:
    """Mean salary of each employee over all of their records: employee_id, avg_salary."""
    return records.groupBy("employee_id").agg(mean("salary").alias("avg_salary"))


def sector_count_by_employee(lines: DataFrame) -> DataFrame:
    """Lines per employee id, counting every line of the feed, records or not.

    The id is the text before the first ',' (the whole line when it has none). The result
    column keeps its historical name, n_sectors, although it counts lines.
    """
    employee_id = F.substring_index(F.col("line"), ",", 1)
    return (lines.groupBy(employee_id.alias("employee_id"))
            .agg(F.count("*").alias("n_sectors")))


def distinct_sectors_by_employee(records: DataFrame) -> DataFrame:
    """Number of different sector texts per employee: employee_id, n_sectors."""
    return (records.groupBy("employee_id")
            .agg(F.count_distinct("sector").alias("n_sectors")))


def salary_summary_by_sector(records: DataFrame) -> DataFrame:
    """Per sector: records, distinct employees, lowest, highest, total and mean salary."""
    return records.groupBy("sector").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("employee_id").alias("n_employees"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.sum("salary").alias("total_salary"),
        mean("salary").alias("avg_salary"),
    )


def avg_salary_by_sector_year(records: DataFrame) -> DataFrame:
    """Per (sector, year text): records, distinct employees and mean salary."""
    return records.groupBy("sector", "year").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("employee_id").alias("n_employees"),
        mean("salary").alias("avg_salary"),
    )


def employee_salary_by_year(records: DataFrame) -> DataFrame:
    """Per (employee, year text): records, total and mean salary, distinct sectors."""
    return records.groupBy("employee_id", "year").agg(
        F.count("*").alias("n_records"),
        F.sum("salary").alias("total_salary"),
        mean("salary").alias("avg_salary"),
        F.count_distinct("sector").alias("n_sectors"),
    )


def top_paid_employees_by_sector(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` employees with the highest mean salary within each sector.

    Equal means go to the smaller employee_id (code-point order). Ranks are 1..k.
    """
    per_employee = records.groupBy("sector", "employee_id").agg(
        exact_sum("salary").alias("_total"), F.count("*").alias("_n")
    )
    ranked = top_rows(
        per_employee.withColumn("avg_salary", F.col("_total").cast("double") / F.col("_n")),
        [ratio_key(F.col("_total"), F.col("_n")).desc(), F.col("employee_id").asc()],
        k,
        partition_by=["sector"],
    )
    return ranked.select("sector", F.col("rank").cast("int"), "employee_id", "avg_salary")


def approx_median_salary_by_sector(records: DataFrame) -> DataFrame:
    """Approximate median salary per sector, with the exact record count.

    ``percentile_approx`` keeps a bounded summary per sector and merges partial summaries
    across tasks; the answer is a salary of the sector within n / 10000 ranks of the median.
    """
    return records.groupBy("sector").agg(
        F.count("*").alias("n_records"),
        F.percentile_approx("salary", 0.5, QUANTILE_ACCURACY).alias("median_salary"),
    )


def approx_distinct_employees_by_sector(records: DataFrame) -> DataFrame:
    """Approximate distinct employees per sector from mergeable HLL sketches."""
    return records.groupBy("sector").agg(
        F.count("*").alias("n_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", HLL_LG_K)).alias("approx_employees"),
    )


def sector_salary_trend(records: DataFrame) -> DataFrame:
    """Per sector and calendar year: records, mean salary, and the change in mean salary
    from the sector's previous year with records.

    Only records whose year field is an integer (blanks around it allowed) take part; the
    rest carry no usable year. Columns: sector, year, n_records, avg_salary, prev_year,
    prev_avg_salary, change, pct_change (NULL when there is no previous year or its mean
    is 0). The window runs over one row per (sector, year), so a sector's history is as
    long as its calendar, whatever its number of records.
    """
    dated = records.select("sector", "salary", integer_value(F.col("year")).alias("year"))
    per_year = dated.filter(F.col("year").isNotNull()).groupBy("sector", "year").agg(
        F.count("*").alias("n_records"), mean("salary").alias("avg_salary"))
    by_year = Window.partitionBy("sector").orderBy("year")
    prev_avg = F.col("prev_avg_salary")
    change = F.col("avg_salary") - prev_avg
    return per_year.select(
        "sector", "year", "n_records", "avg_salary",
        F.lag("year").over(by_year).alias("prev_year"),
        F.lag("avg_salary").over(by_year).alias("prev_avg_salary"),
    ).select(
        "sector", "year", "n_records", "avg_salary", "prev_year", "prev_avg_salary",
        change.alias("change"),
        F.when(prev_avg != 0, change / prev_avg).alias("pct_change"),
    )


def implausible_salaries(records: DataFrame, factor: int = 10) -> DataFrame:
    """Records whose salary is probably mistyped, with the employee's median salary.

    That is a salary of 0 or less, or one over ``factor`` times (or under a ``factor``-th of) the
    median of all of the employee's records, where the median is above 0.
    """
    medians = records.groupBy("employee_id").agg(F.median("salary").alias("median_salary"))
    salary, median = F.col("salary"), F.col("median_salary")
    far = (median > 0) & ((salary > factor * median) | (salary * F.lit(float(factor)) < median))
    return records.join(medians, "employee_id").filter((salary <= 0) | far).select(
        "seq", "employee_id", "sector", "salary", "year", "median_salary")


def employee_sector_moves(records: DataFrame) -> DataFrame:
    """Steps of employees from one year's sector to the next year's, with the pay in both.

    Only years of four digits count. A year's sector is that of its last record to arrive, and its
    pay the mean over all its records. Staying in a sector is a step too.
    """
    years = records.filter(F.col("year").rlike(r"^[0-9]{4}\z")).groupBy("employee_id", "year").agg(
        F.max_by("sector", "seq").alias("from_sector"), mean("salary").alias("_before"))
    career = Window.partitionBy("employee_id").orderBy("year")
    steps = years.withColumns({"to_sector": F.lead("from_sector").over(career),
                               "_after": F.lead("_before").over(career)})
    return steps.filter(F.col("_after").isNotNull()).groupBy("from_sector", "to_sector").agg(
        F.count("*").alias("n_steps"), F.count_distinct("employee_id").alias("n_employees"),
        F.avg("_before").alias("avg_pay_before"), F.avg("_after").alias("avg_pay_after"))
