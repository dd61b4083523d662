"""JDBC tables (PostgreSQL, Derby and other databases): options, not connections.

Connection settings are passed by the caller and never logged.  Reads can be
split over ``partitions`` ranges of a numeric column so that a large table
is not read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawstar.session import write_counted


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions or 1))
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
) -> None:
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


class JdbcTarget:
    """A database schema as a write target for whole tables (marts, for example).

    ``properties`` carries the driver, credentials and any table options
    (such as ``createTableOptions`` for an engine clause); ``write`` returns
    the rows written.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None, prefix: str = ""):
        self.url = url
        self.properties = dict(properties or {})
        self.prefix = prefix

    def write(self, name: str, df: DataFrame, mode: str = "append") -> int:
        return write_counted(df, lambda d: write_jdbc(d, self.url, self.prefix + name, mode, self.properties))
