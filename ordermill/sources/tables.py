"""Declared schemas of the raw extracts and readers for them.

Every loader reads with an explicit schema: a file whose column types drift
fails loudly instead of being silently re-inferred, and Spark skips the
schema-inference pass over the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordermill.sources.csv_lines import read_csv


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    # Six-year order extract: numeric price, day-first text date.
    "order_archive": _schema(
        ("id_o", LongType()), ("user_id", LongType()), ("price", DoubleType()), ("o_date", StringType())
    ),
    # Two-year text export: decimal-comma price and day-first date as text.
    "order_dump": _schema(
        ("id_o", LongType()), ("user_id", LongType()), ("price", StringType()), ("o_date", StringType())
    ),
    "price_fixes": _schema(("id_o", LongType()), ("price", DoubleType()), ("fixed_at", TimestampNTZType())),
    "basket_lines": _schema(
        ("id_b", IntegerType()), ("id_o", LongType()), ("id_prod", LongType()),
        ("q", IntegerType()), ("price_for_one", DoubleType()),
    ),
    "attributes": _schema(("id_prop", IntegerType()), ("name", StringType())),
    "attr_values": _schema(
        ("id_pv", LongType()), ("id_prod", LongType()), ("id_prop", IntegerType()), ("value", StringType())
    ),
    "card_holders": _schema(("id_client", LongType()), ("limit_sum", LongType())),
    "card_payments": _schema(
        ("id_transaction", LongType()), ("id_client", LongType()), ("transaction_date", LongType()),
        ("transaction_time", LongType()), ("transaction_sum", LongType()),
    ),
    "travellers": _schema(
        ("id", LongType()), ("firstname", StringType()), ("lastname", StringType()), ("phone", LongType()),
        ("email", StringType()), ("address", StringType()), ("comment", StringType()),
        ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
        ("user_acquisition_channel", IntegerType()),
    ),
    "hotels": _schema(
        ("id", LongType()), ("name", StringType()), ("city", IntegerType()), ("address", StringType()),
        ("hotel_category", StringType()), ("food_type", IntegerType()), ("room_types", IntegerType()),
        ("description", StringType()),
    ),
    "tickets": _schema(
        ("id", LongType()), ("name_travel", IntegerType()), ("ticket_issue_date", TimestampNTZType()),
        ("date_and_time_of_flight", TimestampNTZType()), ("client_id", LongType()),
        ("id_countries", LongType()), ("id_airport_name", LongType()), ("is_there_a_transplant", LongType()),
        ("need_for_a_visa", StringType()), ("restrictions", StringType()), ("purpose_of_travel", StringType()),
        ("hotel", LongType()), ("price", DecimalType(10, 2)), ("bonus_program", LongType()),
        ("payment_methods", LongType()),
    ),
    "ticket_statuses": _schema(("id_ticket", LongType()), ("status", StringType())),
}

# Tables in the order the key audit lists them.
TABLE_NAMES = list(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw extract under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_order_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a raw order CSV as the shop exports it.

    ``;`` separates fields, ``"`` quotes, lines may end in CRLF, and the
    first line of each file is a header. Large files are split over tasks. Quoted values may hold separators,
    doubled quotes and line breaks. Every column is read as text unless a
    ``schema`` says otherwise; its column ``unreadable``, if it has one, gets
    the text of lines that don't fit the schema.
    """
    schema = schema or _schema(
        ("id_o", StringType()), ("user_id", StringType()), ("price", StringType()), ("o_date", StringType())
    )
    return read_csv(spark, path, schema)
