"""The stored table of current reviews, into which deliveries are merged batch by batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from civitas.plans.keyed_tables import KeyedTable, merge_batch
from civitas.plans.reviews import counted_deliveries, merge_into
from civitas.plans.warehouse import Warehouse
from civitas.schemas import REVIEWS
from civitas.session import fresh_dir
from civitas.sources import tables


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, batch: str, output_root: str) -> DataFrame:
    """Merge a named batch of deliveries into the current reviews stored at ``output_root``, and return these.

    New reviews are added, and of each review the delivery that landed last is kept, with the number of its
    deliveries so far. Batches may come in any order; one that was merged before is skipped.
    """
    rows = counted_deliveries(deliveries)
    table = KeyedTable(Warehouse(spark, output_root), "current_reviews", REVIEWS.key, rows.schema)
    return merge_batch(table, batch, rows, merge_into)


def run_merge_review_deliveries(spark: SparkSession, root: str, since: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Merge the deliveries before ``since`` in one batch, and the later ones in another."""
    deliveries = tables.read_table(spark, root, tables.REVIEW_RECORDS)
    output, late = fresh_dir(spark, "reviews"), F.col("landed_at") >= F.lit(since).cast("timestamp_ntz")
    merge_deliveries(spark, deliveries.where(~late), "history", output)
    return merge_deliveries(spark, deliveries.where(late), "latest", output)
