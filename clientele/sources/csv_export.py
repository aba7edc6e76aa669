"""Order lines from a headed CSV export, typed like the order-line table.

The export has one row per order line with title-case headers.  Text is
Latin-1 by default, quotes inside quoted fields are doubled, and empty or
'NA' fields are missing.  Dates must use one of the accepted layouts; with
``strict_dates`` a date that matches none of them stops the load, because a
silently missing order date would drop the line from every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.parsing import cleaned_text, parse_decimal, parse_integer
from clientele.operators.cleaning import parse_date_columns
from clientele.sources.order_lines import ORDER_LINE_SCHEMA, map_columns
from clientele.sources.sinks import read_csv

# Header names of the retail export and the column names used here.
EXPORT_HEADERS = {
    "Row ID": "row_id", "Order ID": "order_id", "Order Date": "order_date", "Ship Date": "ship_date",
    "Ship Mode": "ship_mode", "Customer ID": "customer_id", "Customer Name": "customer_name",
    "Segment": "segment", "Country": "country", "City": "city", "State": "state",
    "Postal Code": "postal_code", "Region": "region", "Product ID": "product_id", "Category": "category",
    "Sub-Category": "sub_category", "Product Name": "product_name", "Sales": "sales",
    "Quantity": "quantity", "Discount": "discount", "Profit": "profit",
}


def read_order_export(spark: SparkSession, path: str, headers: dict[str, str] | None = None,
                      encoding: str = "ISO-8859-1", strict_dates: bool = True) -> DataFrame:
    """The export at ``path`` with the order-line columns and types; absent columns are null."""
    raw = read_csv(spark, path, encoding=encoding)
    mapped = map_columns(raw, headers or EXPORT_HEADERS)
    present = set(mapped.columns)
    dates = [c for c in ("order_date", "ship_date", "batch_ts") if c in present]
    typed = parse_date_columns(mapped, dates, strict=strict_dates)
    cols = []
    for f in ORDER_LINE_SCHEMA.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in dates:
            cols.append(F.col(f.name))
        elif f.name in ("row_id", "quantity"):
            cols.append(parse_integer(cleaned_text(F.col(f.name)), "long" if f.name == "row_id" else "int").alias(f.name))
        elif f.name in ("sales", "discount", "profit"):
            cols.append(parse_decimal(cleaned_text(F.col(f.name))).alias(f.name))
        else:
            cols.append(cleaned_text(F.col(f.name)).alias(f.name))
    return typed.select(*cols)
