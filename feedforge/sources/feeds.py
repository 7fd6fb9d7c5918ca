"""Declared schemas of the raw feeds and their readers.

Values arrive as the sources send them, so every column is read as text unless the
source itself stores a type. Nothing is inferred: digit-only text stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str, typed: dict[str, T.DataType] | None = None) -> T.StructType:
    typed = typed or {}
    return T.StructType([T.StructField(n, typed.get(n, T.StringType()), True) for n in names])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "users_a": _text(
        "source_system", "user_id", "email", "phone_number", "status", "created_at",
        "last_updated", typed={"user_id": T.LongType()},
    ),
    "users_b": _text(
        "source_system", "userid", "email_address", "mobile", "is_active",
        "registration_date", "modified_date",
    ),
    "users_c": _text(
        "source_system", "user_guid", "user_email", "msisdn", "status_code",
        "created_timestamp", "updated_timestamp",
    ),
    "services_d": _text(
        "source_system", "service_id", "service_name", "service_code", "user_id", "provider",
        "status", "start_date", "end_date", typed={"service_id": T.LongType()},
    ),
    "services_e": _text(
        "source_system", "svc_id", "svc_description", "category", "user_reference", "vendor",
        "active_flag", "activation_dt", "expiry_dt",
    ),
    "service_catalog": _text(
        "service_code", "canonical_service_name", "service_category", "description",
    ),
    "bill_feed": _text(
        "bill_id", "billing_system_reference_no", "customer_id", "payment_date", "amount", "vat",
        "total_amount", "currency", "status", "created_at", "extracted_at",
        typed={"extracted_at": T.TimestampType()},
    ),
    "bill_feed_typed": _text(
        "bill_id", "billing_system_reference_no", "customer_id", "payment_date", "amount", "vat",
        "total_amount", "currency", "status", "created_at", "extracted_at",
        typed={
            "bill_id": T.LongType(),
            "payment_date": T.TimestampType(),
            "amount": T.DoubleType(),
            "vat": T.DoubleType(),
            "total_amount": T.DoubleType(),
            "created_at": T.TimestampType(),
            "extracted_at": T.TimestampType(),
        },
    ),
    "txn_feed": _text("transaction_id", "merchant_name", "transaction_data", "created_at"),
    "txn_archive": _text("transaction_id", "merchant_name", "transaction_data", "created_at"),
    "refund_feed": _text("refund_id", "transaction_id", "refund_type", "amount", "refunded_at"),
}


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from the folder ``root`` with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))
