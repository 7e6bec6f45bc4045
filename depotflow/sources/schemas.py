"""Declared schemas of the warehouse tables.

Ids are BIGINT, ``created_at`` has no time zone, weights and volumes are
DECIMAL(12,3), barcodes and post codes are text (they keep leading zeros).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "order_items": (
        "id BIGINT, order_id BIGINT, order_sort_num BIGINT, curr_stk_id BIGINT, "
        "customer_id BIGINT, orderQty BIGINT, pickingQty BIGINT, putawayQty BIGINT, "
        "putaway_pin STRING, shipping_number STRING"
    ),
    "orders_logs": (
        "id BIGINT, order_id BIGINT, order_item_id BIGINT, order_sort_num BIGINT, "
        "curr_stk_id BIGINT, customer_id BIGINT, used_barcode_num STRING, "
        "orderQty BIGINT, pickingQty BIGINT, putawayQty BIGINT, putaway_pin STRING, "
        "shipping_number STRING, action STRING, created_at TIMESTAMP_NTZ, created_by BIGINT"
    ),
    "current_stocks": "id BIGINT, stock_id BIGINT, box_id BIGINT",
    "stocks": (
        "id BIGINT, code STRING, name STRING, feature STRING, production_date DATE, "
        "weight DECIMAL(12,3), volume DECIMAL(12,3)"
    ),
    "barcodes": "curr_stk_id BIGINT, barcode STRING",
    "boxes": "id BIGINT, name STRING, location_id BIGINT",
    "locations": "id BIGINT, name STRING, warehouse_id BIGINT",
    "warehouses": "id BIGINT, name STRING",
    "customers": "id BIGINT, name STRING, post_code STRING, phone STRING, email STRING",
    "users": "id BIGINT, name STRING",
    "export_jobs": (
        "id BIGINT, table_name STRING, status STRING, percent INT, search_values STRING, "
        "file_name STRING, file_path STRING"
    ),
    "export_job_changes": "id BIGINT, job_id BIGINT, status STRING, reason STRING, changed_at TIMESTAMP_NTZ",
}

# The key of each table; barcodes has none of its own and is keyed by position.
TABLE_KEYS: dict[str, str] = {name: "id" for name in TABLE_SCHEMAS}
TABLE_KEYS["barcodes"] = "curr_stk_id"

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)
# What a snapshot copies: all tables but the history of the request queue.
SNAPSHOT_TABLES: tuple[str, ...] = tuple(name for name in TABLE_NAMES if name != "export_job_changes")


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])
