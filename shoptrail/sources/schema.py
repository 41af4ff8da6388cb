"""Schema definitions for the shop's tables."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 13 fields of a log line, in the order in which they are written.
LOG_FIELDS = [
    StructField("action_date", StringType()),
    StructField("user_id", LongType()),
    StructField("session_id", StringType()),
    StructField("page_id", LongType()),
    StructField("action_time", StringType()),
    StructField("search_keyword", StringType()),
    StructField("click_category_id", LongType()),
    StructField("click_product_id", LongType()),
    StructField("order_category_ids", StringType()),
    StructField("order_product_ids", StringType()),
    StructField("pay_category_ids", StringType()),
    StructField("pay_product_ids", StringType()),
    StructField("city_id", LongType()),
]
FIELD_NAMES = [field.name for field in LOG_FIELDS]

# ``seq`` is an action's unique sequence number in arrival order; it breaks ties between equal timestamps.
ACTION_SCHEMA = StructType([StructField("seq", LongType()), *LOG_FIELDS])
DELIVERY_SCHEMA = StructType(
    [*ACTION_SCHEMA, StructField("delivered_at", TimestampType())]
)

LINE_LOCATION_FIELDS = [
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
]
LOADED_SCHEMA = StructType([*LINE_LOCATION_FIELDS, *LOG_FIELDS])
QUARANTINE_SCHEMA = StructType(
    [
        *LINE_LOCATION_FIELDS,
        *(
            StructField(name, StringType())
            for name in ("reason", "bad_field", "bad_value", "raw_line")
        ),
    ]
)

TARGET_PATH_SCHEMA = "path_id bigint, page_list string"
WATCHED_CATEGORY_SCHEMA = "list_name string, category_id string"
