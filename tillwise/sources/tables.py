"""Declared schemas and readers of the input tables.

Every table is read with its declared schema; nothing is inferred from the
data. ``root`` is a folder holding ``<name>.parquet`` for each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_COLUMNS = [
    "pos_number",
    "ticket_number",
    "ticket_datetime",
    "ticket_amount",
    "user_id",
    "item_id",
    "units_sold",
    "item_price",
    "user_type",
]

POS_LINES = T.StructType(
    [
        T.StructField("pos_number", T.IntegerType()),
        T.StructField("ticket_number", T.LongType()),
        T.StructField("ticket_datetime", T.TimestampNTZType()),
        T.StructField("ticket_amount", T.DoubleType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("user_type", T.StringType()),
    ]
)

# Raw workbook exports: every cell is text. The loyal export starts with the
# till, the new export with the receipt, and names the ids loyalty_id and plu.
LOYAL_SHEET_COLUMNS = [
    "pos_number",
    "ticket_number",
    "ticket_datetime",
    "ticket_amount",
    "user_id",
    "item_id",
    "units_sold",
    "item_price",
]
NEW_SHEET_COLUMNS = [
    "ticket_number",
    "pos_number",
    "ticket_datetime",
    "ticket_amount",
    "loyalty_id",
    "plu",
    "units_sold",
    "item_price",
]


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


LOYAL_SHEET = _strings(LOYAL_SHEET_COLUMNS)
NEW_SHEET = _strings(NEW_SHEET_COLUMNS)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("exclude_purchased", T.BooleanType()),
        T.StructField("price_min", T.DoubleType()),
        T.StructField("price_max", T.DoubleType()),
        T.StructField("first_purchase_price", T.DoubleType()),
    ]
)

BASKET_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("n", T.IntegerType()),
    ]
)

SIMILAR_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("n", T.IntegerType()),
    ]
)

USER_FACTORS = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("features", T.ArrayType(T.FloatType()))]
)
ITEM_FACTORS = T.StructType(
    [T.StructField("item_id", T.StringType()), T.StructField("features", T.ArrayType(T.FloatType()))]
)

SCHEMAS = {
    "pos_lines": POS_LINES,
    "loyal_sheet": LOYAL_SHEET,
    "new_sheet": NEW_SHEET,
    "rec_requests": REC_REQUESTS,
    "basket_requests": BASKET_REQUESTS,
    "similar_requests": SIMILAR_REQUESTS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
}


# Id columns that the exports call by other names.
ID_ALIASES = {"loyalty_id": "user_id", "plu": "item_id"}


def standardize_columns(df: DataFrame) -> DataFrame:
    """Map display headers and the id aliases to line column names; lower-case
    the rest and turn spaces into underscores."""
    names = []
    for c in df.columns:
        key = c.strip().lower()
        names.append(ID_ALIASES.get(key, key.replace(" ", "_")))
    return df.toDF(*names)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema, from Parquet or from CSV
    with a header (``<name>.csv``).

    Columns of till lines in CSV are found by their headers, in any order."""
    if fmt == "csv":
        path, schema = f"{root.rstrip('/')}/{name}.csv", SCHEMAS[name]
        reader = spark.read.option("header", True).option("multiLine", True)
        if name != "pos_lines":
            return reader.schema(schema).csv(path)
        names = standardize_columns(reader.csv(path)).columns
        given = [schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in names]
        missing = [field for field in schema if field.name not in names]
        return reader.schema(T.StructType(given + missing)).csv(path).select(*schema.names)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_lines")
