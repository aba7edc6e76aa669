"""Order lines made up for tests."""

from pyspark.sql import functions as F

from clientele.sources.order_lines import ORDER_LINE_SCHEMA


def write_lines(spark, folder, rows):
    """Writes (row_id, customer_id, order_id, order_date, batch_ts, sales) as an order-line table; other columns are null."""
    given = spark.createDataFrame(rows, "row_id long, customer_id string, order_id string, order_date string, "
                                        "batch_ts string, sales double")
    given.select(*((F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in ORDER_LINE_SCHEMA.fields)).write.parquet(f"{folder}/order_lines.parquet")
    return str(folder)


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
