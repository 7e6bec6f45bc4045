"""Enrichment joins: positions, items, places, barcodes, customers and staff.

All joins are single-key left outer equi-joins, so a null or dangling key
yields NULLs and never drops or repeats a fact row (dimension ids are unique).
The small position chain (item, box, location, warehouse, barcodes) is joined
once per position, and the large fact tables join that profile only once.
Spark's size-checked broadcast and adaptive skew splitting choose the join
strategy; busy positions and the large customer are split, not dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_LINE_COLUMNS = [
    "OrderItemId", "OrderId", "OrderItemOrderNumber", "ItemCode", "ItemName",
    "ItemDescription", "ItemProductionDate", "ItemWeight", "ItemVolume", "Barcode",
    "OrderQty", "PickingQty", "PickPlace_W", "PickPlace_L", "PickPlace_B", "PutawayQty",
    "PutawayLocId", "ShippingNumber", "CurrCustomerId", "CurrCustomerName",
    "CurrCustomerPostCode", "CurrCustomerPhone", "CurrCustomerEmail",
]

ACTIVITY_BASE_COLUMNS = [
    "id", "order_id", "order_item_id", "order_sort_num", "ItemCode", "ItemName",
    "ItemDescription", "ItemProductionDate", "ItemWeight", "ItemVolume", "Barcode",
    "orderQty", "pickingQty", "PickPlace_W", "PickPlace_L", "PickPlace_B", "putawayQty",
    "putaway_pin", "shipping_number", "CurrCustomerId", "CurrCustomerName", "post_code",
    "phone", "email", "action", "created_at",
]
ACTIVITY_ENRICHED_COLUMNS = ACTIVITY_BASE_COLUMNS + ["Created_by"]
ACTIVITY_REPORT_COLUMNS = ACTIVITY_BASE_COLUMNS + ["ElapsedSeconds", "Created_by", "ElapsedBand"]

ITEM_COLUMNS = ["ItemCode", "ItemName", "ItemDescription", "ItemProductionDate",
                "ItemWeight", "ItemVolume"]
PLACE_COLUMNS = ["PickPlace_B", "PickPlace_L", "PickPlace_W"]


def place_chain(boxes: DataFrame, locations: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One row per box: its name, location name and warehouse name.

    A null or dangling location nulls the location and the warehouse; a null
    or dangling warehouse nulls the warehouse only.
    """
    bx = boxes.select(F.col("id").alias("_box_id"), F.col("name").alias("PickPlace_B"),
                      F.col("location_id").alias("_box_location"))
    lc = locations.select(F.col("id").alias("_loc_id"), F.col("name").alias("PickPlace_L"),
                          F.col("warehouse_id").alias("_loc_warehouse"))
    wh = warehouses.select(F.col("id").alias("_wh_id"), F.col("name").alias("PickPlace_W"))
    return (bx.join(lc, F.col("_box_location") == F.col("_loc_id"), "left")
              .join(wh, F.col("_loc_warehouse") == F.col("_wh_id"), "left")
              .select("_box_id", "PickPlace_B", "PickPlace_L", "PickPlace_W",
                      F.col("_wh_id").alias("_warehouse_id")))


def position_profile(current_stocks: DataFrame, stocks: DataFrame, boxes: DataFrame,
                     locations: DataFrame, warehouses: DataFrame,
                     barcode_lists: DataFrame | None = None) -> DataFrame:
    """One row per stock position with its item, place and (optionally) barcodes.

    Columns: ``_pos_id``, ``stock_id``, the item columns, the place columns,
    ``_warehouse_id`` and, when ``barcode_lists`` is given, ``Barcode``.
    """
    cs = current_stocks.select(F.col("id").alias("_pos_id"), "stock_id", "box_id")
    st = stocks.select(F.col("id").alias("_stock_id"), F.col("code").alias("ItemCode"),
                       F.col("name").alias("ItemName"), F.col("feature").alias("ItemDescription"),
                       F.col("production_date").alias("ItemProductionDate"),
                       F.col("weight").alias("ItemWeight"), F.col("volume").alias("ItemVolume"))
    places = place_chain(boxes, locations, warehouses)
    prof = (cs.join(st, F.col("stock_id") == F.col("_stock_id"), "left")
              .join(places, F.col("box_id") == F.col("_box_id"), "left"))
    cols = ["_pos_id", "stock_id", *ITEM_COLUMNS, *PLACE_COLUMNS, "_warehouse_id"]
    if barcode_lists is not None:
        bl = barcode_lists.select(F.col("curr_stk_id").alias("_bl_pos"),
                                  F.col("barcode_list").alias("Barcode"))
        prof = prof.join(bl, F.col("_pos_id") == F.col("_bl_pos"), "left")
        cols.append("Barcode")
    return prof.select(*cols)


def barcode_lists(barcodes: DataFrame) -> DataFrame:
    """Per labelled position: its non-null barcodes sorted and comma-joined.

    Duplicates and empty strings are kept, values are not trimmed, order is
    ascending by code point; the list is NULL when all barcodes are NULL.
    """
    return (barcodes.where(F.col("curr_stk_id").isNotNull())
            .groupBy("curr_stk_id")
            .agg(F.array_sort(F.collect_list("barcode")).alias("_codes"),
                 F.count("barcode").alias("barcode_count"))
            .select("curr_stk_id",
                    F.when(F.col("barcode_count") > 0, F.array_join("_codes", ","))
                     .alias("barcode_list"),
                    "barcode_count"))


def customer_columns(customers: DataFrame, prefixed: bool) -> DataFrame:
    """Customer attributes renamed for a report (order lines use the long names)."""
    if prefixed:
        names = {"name": "CurrCustomerName", "post_code": "CurrCustomerPostCode",
                 "phone": "CurrCustomerPhone", "email": "CurrCustomerEmail"}
    else:
        names = {"name": "CurrCustomerName", "post_code": "_cust_post_code",
                 "phone": "_cust_phone", "email": "_cust_email"}
    return customers.select(F.col("id").alias("CurrCustomerId"),
                            *[F.col(src).alias(dst) for src, dst in names.items()])


def enrich_order_lines(order_items: DataFrame, profile: DataFrame, customers: DataFrame,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with item, barcodes, place and customer, in report columns.

    ``profile`` must come from :func:`position_profile` with barcode lists.
    ``extra`` names columns of ``order_items`` kept in front (e.g. job_id).
    """
    cu = customer_columns(customers, prefixed=True)
    joined = (order_items.join(profile, F.col("curr_stk_id") == F.col("_pos_id"), "left")
                         .join(cu, F.col("customer_id") == F.col("CurrCustomerId"), "left"))
    renamed = {
        "OrderItemId": F.col("id"), "OrderId": F.col("order_id"),
        "OrderItemOrderNumber": F.col("order_sort_num"), "OrderQty": F.col("orderQty"),
        "PickingQty": F.col("pickingQty"), "PutawayQty": F.col("putawayQty"),
        "PutawayLocId": F.col("putaway_pin"), "ShippingNumber": F.col("shipping_number"),
    }
    cols = [renamed[c].alias(c) if c in renamed else F.col(c) for c in ORDER_LINE_COLUMNS]
    return joined.select(*extra, *cols)


def _brought(rows: DataFrame, key: str, dimension: DataFrame, dimension_key: str, near: str) -> DataFrame:
    """The rows of ``dimension`` that ``rows`` refer to, once for each value of ``near``, as ``_<key>_near``, and dealt by it."""
    place, asked = f"_{key}_near", f"_{key}_asked"
    needed = rows.where(F.col(key).isNotNull()).select(F.col(near).alias(place), F.col(key).alias(asked)).distinct()
    return needed.join(dimension, F.col(asked) == F.col(dimension_key)).drop(asked).repartition(place)


def enrich_activity(logs: DataFrame, profile: DataFrame, customers: DataFrame,
                    users: DataFrame, columns: list[str] = ACTIVITY_ENRICHED_COLUMNS,
                    extra: tuple[str, ...] = (), near: str | None = None) -> DataFrame:
    """Log rows with item, place, customer and staff name, in report columns.

    ``Barcode`` is the scanned ``used_barcode_num``; ``Created_by`` is the
    name of the user who logged the event.  ``columns`` may include columns
    computed on ``logs`` before enrichment (ElapsedSeconds, ElapsedBand).

    With ``near``, a column of ``logs``, the rows are dealt to tasks by it once,
    while they are narrow, and stay there: positions, customers and staff come to them.
    """
    cu = customer_columns(customers, prefixed=False)
    us = users.select(F.col("id").alias("_user_id"), F.col("name").alias("_user_name"))
    prof = profile.drop("Barcode") if "Barcode" in profile.columns else profile
    joined = logs.repartition(near) if near else logs
    for key, dimension, dimension_key in (("curr_stk_id", prof, "_pos_id"), ("customer_id", cu, "CurrCustomerId"),
                                          ("created_by", us, "_user_id")):
        same = F.col(key) == F.col(dimension_key)
        if near:
            dimension = _brought(logs, key, dimension, dimension_key, near)
            same = (F.col(near) == F.col(f"_{key}_near")) & same
        joined = joined.join(dimension, same, "left")
    renamed = {"Barcode": F.col("used_barcode_num"), "post_code": F.col("_cust_post_code"),
               "phone": F.col("_cust_phone"), "email": F.col("_cust_email"),
               "Created_by": F.col("_user_name")}
    cols = [renamed[c].alias(c) if c in renamed else F.col(c) for c in columns]
    return joined.select(*extra, *cols)


def pick_place_paths(current_stocks: DataFrame, stocks: DataFrame, boxes: DataFrame,
                     locations: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every stock position with its item code and name and its pick place."""
    prof = position_profile(current_stocks, stocks, boxes, locations, warehouses)
    return prof.select(F.col("_pos_id").alias("curr_stk_id"), "stock_id", "ItemCode", "ItemName",
                       "PickPlace_B", "PickPlace_L", "PickPlace_W")


# ------------------------------------------------- reference SQL (DuckDB)

BARCODE_LIST_SQL = """
SELECT curr_stk_id, string_agg(barcode, ',' ORDER BY barcode) AS barcode_list,
       count(barcode) AS barcode_count
FROM barcodes WHERE curr_stk_id IS NOT NULL GROUP BY curr_stk_id
"""
