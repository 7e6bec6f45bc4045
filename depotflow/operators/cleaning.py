"""Turning raw scans into events that counts can trust, and raw barcodes into labels that scans can be matched with."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTER_BLANKS = " \t\r\n"
NO_TIME = "no_time"
REPEATED = "repeated"
SAME_EVENT = ["created_at", "created_by", "order_item_id", "action"]


def trimmed(text: Column) -> Column:
    """The text without blanks and line breaks at either end, NULL if nothing is left."""
    inner = F.btrim(text, F.lit(OUTER_BLANKS))
    return F.when(inner != "", inner)


def clean_action(action: Column) -> Column:
    """An action in its one spelling; I becomes i whatever the machine's language."""
    return F.lower(F.translate(trimmed(action), ascii_uppercase, ascii_lowercase))


def marked_events(logs: DataFrame) -> DataFrame:
    """All log rows with ``action`` and ``used_barcode_num`` cleaned, and why a row should not count.

    ``reason`` is ``no_time`` for a row without a time, and ``repeated`` for one
    that has the same time, worker, order line and action as a row with a
    smaller id, which ``first_id`` then names; the smallest one counts.  Groups
    of equal rows are reduced to their smallest id before anything is joined,
    and only groups of several rows are joined back, so no group, however
    large, has to fit into one task.
    """
    cleaned = logs.withColumns({"action": clean_action(F.col("action")), "used_barcode_num": trimmed(F.col("used_barcode_num"))})
    complete = cleaned.dropna(subset=SAME_EVENT)
    repeated = (complete.groupBy(*SAME_EVENT).agg(F.min("id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*[F.col(c).alias(f"_{c}") for c in SAME_EVENT], "_first_id"))
    same = [F.col(c) == F.col(f"_{c}") for c in SAME_EVENT]
    is_copy = F.col("id") > F.col("_first_id")
    reason = F.when(F.col("created_at").isNull(), F.lit(NO_TIME)).when(is_copy, F.lit(REPEATED))
    return cleaned.join(repeated, same, "left").select(
        *logs.columns, reason.alias("reason"), F.when(is_copy, F.col("_first_id")).alias("first_id"))


def ean13_sum(digits: Column, first_weight: int) -> Column:
    """The digits added up with weights 1 and 3 in turn; a valid code gives a multiple of 10."""
    weights = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(i % 2 == 1, first_weight).otherwise(4 - first_weight))
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, i, F.lit(1)).cast("int"))
    return F.aggregate(F.zip_with(weights, values, lambda w, d: w * d), F.lit(0), lambda a, b: a + b)


def clean_barcode_labels(barcodes: DataFrame, current_stocks: DataFrame) -> DataFrame:
    """Every different label as stored, with its copies, its ``clean`` form, and why it can't be used.

    Blanks at the ends go.  A code of 12 digits has lost its leading one, which follows
    from the check digit of EAN-13.  Other codes stay in use even where they aren't
    ``valid`` EAN-13.  ``reason`` is ``empty``, ``no_position`` (the position is unknown)
    or NULL.
    """
    labels = barcodes.groupBy("curr_stk_id", "barcode").agg(F.count(F.lit(1)).alias("copies")).withColumn("_inner", trimmed(F.col("barcode")))
    lost = F.pmod(-ean13_sum(F.col("_inner"), 3), F.lit(10)).cast("string")
    labels = labels.withColumn("clean", F.when(F.col("_inner").rlike(r"\A[0-9]{12}\z"), F.concat(lost, F.col("_inner"))).otherwise(F.col("_inner")))
    is_code = F.coalesce(F.col("clean").rlike(r"\A[0-9]{13}\z"), F.lit(False))
    valid = F.when(is_code, ean13_sum(F.col("clean"), 1) % 10 == 0).otherwise(F.lit(False))
    known = current_stocks.select(F.col("id").alias("_known"))
    reason = F.when(F.col("clean").isNull(), "empty").when(F.col("_known").isNull(), "no_position")
    return (labels.join(known, F.col("curr_stk_id") == F.col("_known"), "left")
            .select("curr_stk_id", "barcode", "copies", "clean", valid.alias("valid"), reason.alias("reason")))
