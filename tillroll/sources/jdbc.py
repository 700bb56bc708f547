"""Relations evaluated by a database and read over JDBC.

A query handed to the database runs there; Spark reads only its result rows.
This is how an aggregate over a large remote table stays cheap: the grouping
happens next to the data and only one row per group crosses the network.
Credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_options(url: str, query: str, user: str | None = None, password: str | None = None,
                       driver: str | None = None, fetch_size: int = 10_000,
                       extra: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options that run ``query`` in the database as an aliased subquery."""
    options = {"url": url, "dbtable": f"({query}) AS q", "fetchsize": str(fetch_size)}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    options.update(extra or {})
    return options


def read_jdbc_query(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """Read the result of ``query`` evaluated by the database at ``url``."""
    return spark.read.format("jdbc").options(**jdbc_query_options(url, query, **kwargs)).load()


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    user: str | None = None, password: str | None = None,
                    driver: str | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel range scans.

    Use this when Spark itself should aggregate (for example when the
    database cannot); each task reads one range of ``partition_column``.
    """
    options = {
        "url": url,
        "dbtable": table,
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
    }
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    return spark.read.format("jdbc").options(**options).load()
