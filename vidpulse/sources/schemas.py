"""Declared schemas of the four raw inputs and of the JSON event payload.

Inputs are always read with these schemas, never inferred, so a shard with a
missing column reads as NULLs instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

APP_EVENTS = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("params", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Only the three payload fields the engagement jobs use are declared; the
# parser skips every other key (including multi-KB traces) without building it.
# Each field is kept as a VARIANT so that strings, numbers, JSON null, objects
# and arrays stay distinguishable; malformed or non-object payloads land in
# the corrupt-record column.
PAYLOAD = T.StructType(
    [
        T.StructField("user_id", T.VariantType()),
        T.StructField("video_id", T.VariantType()),
        T.StructField("percentage_watched", T.VariantType()),
        T.StructField("_end", T.BooleanType()),
    ]
)
# A payload followed by a mark that shows where its text ended.
PAYLOAD_ITEMS = T.ArrayType(PAYLOAD)
# The same with the feed that an event was seen in.
FEED_PAYLOAD_ITEMS = T.ArrayType(T.StructType([*PAYLOAD.fields, T.StructField("feed_type", T.VariantType())]))

METADATA = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)

USER_SNAPSHOTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField(
            "user_info",
            T.StructType(
                [
                    T.StructField("last_active_timestamp", T.LongType()),
                    T.StructField("user_first_touch_timestamp", T.LongType()),
                    T.StructField("first_purchase_date", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("category", T.StringType()),
                    T.StructField("mobile_brand_name", T.StringType()),
                    T.StructField("mobile_model_name", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("continent", T.StringType()),
                    T.StructField("sub_continent", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("city", T.StringType()),
                    T.StructField("metro", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "audiences",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("membership_start_timestamp_micros", T.LongType()),
                        T.StructField("membership_expiry_timestamp_micros", T.LongType()),
                        T.StructField("npa", T.BooleanType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "user_properties",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField(
                            "value",
                            T.StructType(
                                [
                                    T.StructField("string_value", T.StringType()),
                                    T.StructField("int_value", T.LongType()),
                                    T.StructField("double_value", T.DoubleType()),
                                    T.StructField("set_timestamp_micros", T.LongType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
        T.StructField(
            "user_ltv",
            T.StructType(
                [T.StructField("revenue", T.DoubleType()), T.StructField("currency", T.StringType())]
            ),
        ),
        T.StructField(
            "predictions",
            T.StructType(
                [
                    T.StructField("in_app_purchase_score_7d", T.DoubleType()),
                    T.StructField("purchase_score_7d", T.DoubleType()),
                    T.StructField("churn_score_7d", T.DoubleType()),
                    T.StructField("revenue_28d_in_usd", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "privacy_info",
            T.StructType(
                [
                    T.StructField("is_limited_ad_tracking", T.StringType()),
                    T.StructField("is_ads_personalization_allowed", T.StringType()),
                    T.StructField("uses_transient_token", T.StringType()),
                ]
            ),
        ),
        T.StructField("occurrence_date", T.StringType()),
        T.StructField("last_updated_date", T.StringType()),
    ]
)

VIDEO_OBJECTS = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("md5_hash", T.StringType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("metadata", METADATA),
        T.StructField("content", T.BinaryType()),
    ]
)

VIDEO_EMBEDDINGS = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("metadata", METADATA),
        T.StructField("ml_generate_embedding_result", T.ArrayType(T.DoubleType())),
        T.StructField("ml_generate_embedding_status", T.StringType()),
        T.StructField("ml_generate_embedding_start_sec", T.LongType()),
        T.StructField("ml_generate_embedding_end_sec", T.LongType()),
    ]
)
