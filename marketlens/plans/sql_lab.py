"""The SQL lab: user SQL over the dashboard rows, registered as the view ``df``.

Only queries are accepted. A statement is first wrapped as a subquery and analysed;
``DROP``, ``INSERT``, ``SET`` and other commands cannot be a subquery, so they fail to
parse in that position and are rejected without ever running. This guards against
accidents; it is not a security sandbox.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.dashboard import DASHBOARD_ROWS_SQL, dashboard_rows

DEFAULT_QUERY = (
    "SELECT purchase_quarter, COUNT(*) AS orders, "
    "AVG(CASE WHEN late_flag THEN 1 ELSE 0 END) AS late_rate "
    "FROM df GROUP BY 1 ORDER BY 1"
)
ORDERS_BY_STATE_QUERY = "SELECT customer_state, COUNT(*) AS n_rows FROM df GROUP BY 1 ORDER BY 2 DESC"

# A demonstration set: a query, three commands that must be refused, a query with an
# error, and a grouped query.
GUARD_STATEMENTS = (
    "SELECT COUNT(*) FROM df",
    "DROP TABLE df",
    "INSERT INTO df SELECT * FROM df",
    "SET spark.sql.ansi.enabled=false",
    "SELECT no_such_column FROM df",
    "SELECT customer_state, COUNT(*) FROM df GROUP BY 1",
)


def register_lab_view(spark: SparkSession, data_dir: str, name: str = "df", **filters) -> DataFrame:
    """Register the filtered dashboard rows as a temporary view, with ``late_flag`` as a boolean."""
    rows = dashboard_rows(spark, data_dir, **filters).withColumn("late_flag", F.col("late_flag").cast("boolean"))
    rows.createOrReplaceTempView(name)
    return rows


@dataclass
class LabResult:
    accepted: bool
    rejected: bool
    failed: bool
    frame: DataFrame | None
    error: str | None


def run_user_sql(spark: SparkSession, text: str) -> LabResult:
    """Run ``text`` if it is a query; report commands as rejected and query errors as failed."""
    body = text.strip().rstrip(";").strip()
    if not body:
        return LabResult(False, True, False, None, "empty statement")
    try:
        # The bracket is on a line of its own, so that a comment at the end doesn't hide it.
        spark.sql(f"SELECT * FROM ({body}\n) AS user_query").schema
    except ParseException as e:
        return LabResult(False, True, False, None, str(e).splitlines()[0])
    except AnalysisException as e:
        return LabResult(False, False, True, None, str(e).splitlines()[0])
    try:
        frame = spark.sql(body)
    except Exception as e:
        return LabResult(False, False, True, None, str(e).splitlines()[0])
    return LabResult(True, False, False, frame, None)


def _lab_query(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    register_lab_view(spark, data_dir)
    res = run_user_sql(spark, text)
    if not res.accepted:
        raise ValueError(res.error)
    return res.frame


def sql_lab_default_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and late share per purchase quarter, in quarter order."""
    return _lab_query(spark, data_dir, DEFAULT_QUERY)


def sql_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard rows per customer state, largest first."""
    return _lab_query(spark, data_dir, ORDERS_BY_STATE_QUERY)


def sql_lab_guard(spark: SparkSession, data_dir: str, statements=GUARD_STATEMENTS) -> DataFrame:
    """Run each statement through the guard; one result row per statement."""
    register_lab_view(spark, data_dir)
    out = []
    for i, text in enumerate(statements, start=1):
        res = run_user_sql(spark, text)
        n_rows = None
        if res.accepted:
            try:
                n_rows = res.frame.count()
            except Exception:
                res = LabResult(False, False, True, None, "failed while running")
        out.append((i, res.accepted, res.rejected, res.failed, n_rows))
    return spark.createDataFrame(out, "statement_no int, accepted boolean, rejected boolean, failed boolean, "
                                      "n_rows bigint")


# The SQL lab's two stock queries, restated over the raw tables (DuckDB dialect).
DEFAULT_QUERY_SQL = DASHBOARD_ROWS_SQL + (
    "SELECT purchase_quarter, count(*) AS orders, avg(CASE WHEN late_flag = 1 THEN 1 ELSE 0 END) AS late_rate "
    "FROM rows GROUP BY 1 ORDER BY 1")
ORDERS_BY_STATE_SQL = DASHBOARD_ROWS_SQL + (
    "SELECT customer_state, count(*) AS n_rows FROM rows GROUP BY 1 ORDER BY 2 DESC")
