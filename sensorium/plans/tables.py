"""Table round trips: a comma-delimited users table and a Parquet customers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import catalog
from sensorium.operators.latest_table import LatestTable, latest_by_key
from sensorium.operators.paging import with_page

USERS_COLUMNS = "id INT, nombre STRING, email STRING"
CUSTOMERS_COLUMNS = "name STRING, address STRING"


def user_table_flow(
    spark: SparkSession,
    users: DataFrame,
    database: str = "tienda",
    table: str = "usuarios",
    database_location: str | None = None,
    show: int = 5,
) -> DataFrame:
    """Create the users database and delimited table if missing, append the rows, read a few back.

    Rows are appended as given (a rerun appends again). The read has no order, as
    ``SELECT * ... LIMIT n`` has none.
    """
    catalog.create_database(spark, database, database_location)
    qualified = f"`{database}`.`{table}`"
    catalog.create_delimited_table(spark, qualified, USERS_COLUMNS)
    catalog.append(users.select(F.col("id").cast("int"), "nombre", "email"), qualified)
    return spark.table(qualified).limit(show)


def customer_table_flow(
    spark: SparkSession,
    rows: DataFrame,
    table: str = "customers",
    location: str | None = None,
    size: int = 2,
) -> DataFrame:
    """Create the Parquet customers table if missing, append the rows, and number the whole table in pages."""
    catalog.create_parquet_table(spark, table, CUSTOMERS_COLUMNS, location)
    catalog.append(rows.select("name", "address"), table)
    return with_page(spark.table(table), size).select("page", "name", "address")


USER_KEY = ("id",)
USER_ORDER = ("batch_id", "email", "nombre")


def user_rows_latest(users: DataFrame) -> DataFrame:
    """One current row per user id: from its highest batch, then the greatest email and name."""
    return latest_by_key(users.where(F.col("id").isNotNull()), USER_KEY, USER_ORDER, ()).select(
        "id", "batch_id", "nombre", "email"
    )


def users_table(spark: SparkSession, root: str) -> LatestTable:
    """The users table keyed by id, into which load batches are merged."""
    return LatestTable(spark, root, USER_KEY, USER_ORDER, ())


def merge_user_batches(spark: SparkSession, users: DataFrame, root: str) -> DataFrame:
    """Merge the user rows into the keyed users table and return its current rows."""
    table = users_table(spark, root)
    table.merge(users.where(F.col("id").isNotNull()))
    return table.read().select("id", "batch_id", "nombre", "email")
