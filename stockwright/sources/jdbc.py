"""Exactly-once appends to relational database tables over JDBC."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stockwright.staging import is_local_mode

URL_CONF_KEY = "spark.stockwright.jdbc.url"
CREDENTIAL_CONF_KEYS = {
    "user": "spark.stockwright.jdbc.user",
    "password": "spark.stockwright.jdbc.password",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and credentials. ``connections`` limits the concurrent connections per job."""

    spark: SparkSession
    url: str
    login: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Read the URL and credentials from the Spark config. Local mode falls back to an embedded database."""
        if url := spark.conf.get(URL_CONF_KEY, None):
            credentials = {
                name: spark.conf.get(conf_key, None)
                for name, conf_key in CREDENTIAL_CONF_KEYS.items()
            }
            return cls(
                spark,
                url,
                {
                    name: value
                    for name, value in credentials.items()
                    if value is not None
                },
            )
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_CONF_KEY} to a database that every executor can reach."
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database that is private to this process and opens no port."""
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark, f"jdbc:derby:memory:stockwright_{uuid.uuid4().hex};create=true"
        )

    def append_missing(
        self, table: str, df: DataFrame, key: Sequence[str], column_types: str
    ) -> None:
        """Insert rows whose key is not in the table yet, creating the table if it does not exist.

        A task that is retried after committing writes duplicates. Tasks therefore write to a new
        staging table, and the database inserts its distinct rows into the target in one transaction.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        columns = self._quoted(df.columns)
        key_columns = self._quoted(key)
        insert_sql = f"""
            INSERT INTO {table} ({", ".join(columns)})
            SELECT DISTINCT {", ".join(f"h.{name}" for name in columns)}
            FROM {staging_table} h LEFT JOIN {table} t ON {" AND ".join(f"t.{name} = h.{name}" for name in key_columns)}
            WHERE t.{key_columns[0]} IS NULL
        """
        for name in (table, staging_table):
            self._writer(df.limit(0), name).option(
                "createTableColumnTypes", column_types
            ).save()
        try:
            self._writer(df, staging_table).save()
            self._execute(insert_sql)
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on an integer column."""
        (column,) = self._quoted([partition_column])
        with closing(self._connect()) as connection:
            bounds = connection.createStatement().executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
            bounds.next()
            range_options = {
                "partitionColumn": partition_column,
                "lowerBound": bounds.getLong(1),
                "upperBound": bounds.getLong(2),
            }
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(table), **range_options, fetchsize=10_000)
            .load()
        )

    def _options(self, table: str) -> dict:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            **self.login,
        }

    def _quoted(self, columns: Sequence[str]) -> list[str]:
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{name}{quote}" for name in columns]

    def _execute(self, statement: str) -> None:
        with closing(self._connect()) as connection:
            connection.createStatement().executeUpdate(statement)

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return (
            df.write.format("jdbc")
            .mode("append")
            .options(**self._options(table), batchsize=10_000)
        )

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.login.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
