"""Average concentrations over a report: worldwide, per country, per city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.stats import mean_value


def average_value(
    report: DataFrame,
    parameter: str | None = None,
    by: Sequence[str] = ("country",),
    country: str | None = None,
) -> DataFrame:
    """Plain mean of ``value`` over report rows, grouped by ``by``.

    Rows are first restricted to ``parameter`` and ``country`` when given
    (exact matches).  Each row weighs the same, so busier stations weigh
    more; negative and sentinel values count; nulls are skipped, and a group
    with none has a null mean and ``n_values`` 0.  Null keys form their own
    group.  ``by=()`` gives exactly one row, even over no input.
    """
    df = report
    if parameter is not None:
        df = df.where(F.col("parameter") == parameter)
    if country is not None:
        df = df.where(F.col("country") == country)
    aggs = [mean_value("value").alias("avg_value"), F.count("value").alias("n_values")]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def _mean_sql(v: str = "value") -> str:
    return (
        f"CASE WHEN max(abs({v})) < 1e11 THEN CAST(sum(TRY_CAST({v} AS DECIMAL(18,6))) AS DOUBLE)"
        f" / nullif(count({v}), 0) ELSE avg({v}) END"
    )


def _average_sql(report_sql: str, where: str, by: tuple[str, ...]) -> str:
    keys = ", ".join(by)
    select = f"{keys}, " if by else ""
    group = f"GROUP BY {keys}" if by else ""
    return f"""
WITH r AS ({report_sql})
SELECT {select}{_mean_sql()} AS avg_value, count(value) AS n_values
FROM r WHERE {where} {group}
"""


def _sql():
    from aerolake.operators.reports import ALL_PM_REPORT_SQL, PM25_REPORT_SQL

    return {
        "world_pm25_average_by_country": _average_sql(PM25_REPORT_SQL, "true", ("country",)),
        "world_pm25_average": _average_sql(PM25_REPORT_SQL, "true", ()),
        "world_pm10_average_by_country": _average_sql(ALL_PM_REPORT_SQL, "parameter = 'pm10'", ("country",)),
        "world_pm10_average": _average_sql(ALL_PM_REPORT_SQL, "parameter = 'pm10'", ()),
        "pm10_average_by_city_in_country": _average_sql(
            ALL_PM_REPORT_SQL, "parameter = 'pm10' AND country = 'TH'", ("city",)
        ),
    }


# Reference SQL (DuckDB) of the averages over the reports, by name.
AVERAGES_SQL = _sql()
