"""The ``weather.sensor_data`` table over the landed sensor files.

The table is declared over the JSON-lines folder with every field as text, as a
JSON SerDe table would read quoted numbers; :func:`read_sensor_table` is the
typed view on top, converting the text exactly as message decoding does.
"""

from __future__ import annotations

import logging
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import sensor_json as sj
from sensorium.operators import catalog
from sensorium.streaming.landing import RECORD_END, read_landed, topic_folder

log = logging.getLogger(__name__)

TEXT_COLUMNS = ", ".join(f"`{f}` STRING" for f in sj.READING_FIELDS)


def register_sensor_table(
    spark: SparkSession,
    landing_root: str,
    database: str = "weather",
    table: str = "sensor_data",
    database_location: str | None = None,
) -> str:
    """Create the database and the external table over the landed folder, each only if missing; the table's name.

    A table of that name that lies elsewhere is left as it is. The landed files then get a table
    with a name of their own beside it.
    """
    catalog.create_database(spark, database, database_location)
    folder = topic_folder(landing_root, "sensores")
    own = f"{table}_{blake2b(folder.encode(), digest_size=6).hexdigest()}"
    for qualified in (f"`{database}`.`{table}`", f"`{database}`.`{own}`"):
        catalog.create_json_table(spark, qualified, TEXT_COLUMNS, folder, RECORD_END)
        described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE EXTENDED {qualified}").collect()}
        if described.get("Location", "").rstrip("/").endswith(folder.split(":", 1)[-1].lstrip("/")):
            return qualified
        log.warning("%s already lies over %s, not %s", qualified, described.get("Location"), folder)
    raise ValueError(f"{qualified} already lies elsewhere")


def read_sensor_table(spark: SparkSession, landing_root: str, table: str = "`weather`.`sensor_data`") -> DataFrame:
    """Typed readings from the table, one row per landed record, newest files included."""
    spark.sql(f"REFRESH TABLE {table}")
    landed = read_landed(spark, landing_root, "sensores", lines=spark.table(table))
    return landed.select(
        "partition",
        "offset",
        sj.reading_timestamp(F.col("timestamp")).alias("timestamp"),
        *[sj.measure_value(F.col(m)).alias(m) for m in sj.MEASURE_FIELDS],
    )


def sensor_table_register(
    spark: SparkSession, landing_root: str, database_location: str | None = None
) -> DataFrame:
    """Register ``weather.sensor_data`` over the landed files (idempotent) and read it typed."""
    table = register_sensor_table(spark, landing_root, database_location=database_location)
    return read_sensor_table(spark, landing_root, table)
