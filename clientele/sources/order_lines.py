"""The order-line table: one row per line of a retail order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.sources.snapshots import read_table

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("ship_date", T.TimestampNTZType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("batch_ts", T.TimestampNTZType()),
])

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]

# Rows of the export that share a row_id are byte-for-byte copies, so
# deduplicating on row_id equals deduplicating on every column while letting
# the scan read only the columns a report needs.
COPY_KEY = "row_id"


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines from ``<data_dir>/order_lines.parquet`` or a snapshot, typed as the export."""
    df = read_table(spark, data_dir, "order_lines")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in ORDER_LINE_SCHEMA.fields])


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to the names the operators use.

    ``mapping`` goes from the source name to ours, e.g.
    ``{"Customer ID": "customer_id", "Order Date": "order_date"}``; unmapped
    columns keep their names.
    """
    return df.select([F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])
