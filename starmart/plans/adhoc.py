"""Ad hoc SQL queries against the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SHORT_NAMES, WAREHOUSE_TABLES
from starmart.sources.warehouse import open_warehouse


def run_warehouse_sql(
    spark: SparkSession, warehouse_root: str, sql: str, lenient: bool = False
) -> DataFrame:
    """Register the five warehouse tables as temp views under their own names and run ``sql``.

    Calendar and log columns are exposed under their ``SHORT_NAMES``. Raises ``WarehouseError`` if
    the warehouse cannot be opened.

    ``lenient`` disables ANSI mode for SQL written for a loosely typed database: flags can be compared
    with ``TRUE``, and invalid casts or division by zero return null. The query then runs in a
    separate session, so the caller's configuration is unchanged.
    """
    if lenient:
        spark = spark.newSession()
        spark.conf.set("spark.sql.ansi.enabled", "false")
    warehouse = open_warehouse(spark, warehouse_root)
    short_names = {name: short_name for short_name, name in SHORT_NAMES.items()}
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).withColumnsRenamed(short_names).createOrReplaceTempView(
            table.name
        )
    return spark.sql(sql)
