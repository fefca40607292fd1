"""A device for every coming booking, so that none is promised to two jobs on the same day."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from assetflow.config import materialize
from assetflow.functions.time import date_lit
from assetflow.operators.base import OPEN
from assetflow.operators.rentals import shown_spellings

NO_END = 10_000_000
DEVICE, PLANNED, WAITING = 0, 1, 2


def coming_bookings(job_devices: DataFrame, jobs: DataFrame, devices: DataFrame, from_day) -> DataFrame:
    """pair_id, job_id, device_id, first and last of open pairs of open jobs, in days after ``from_day``.

    Days before it count as that day: bookings that reach it and share an earlier day also share this one.
    """
    begin, end, today = F.to_date("startDate"), F.to_date("endDate"), date_lit(from_day)
    in_time = F.coalesce(end >= today, F.lit(True)) & F.coalesce(end >= begin, F.lit(True))
    open_jobs = jobs.where(F.coalesce(~F.col("status").isin("completed", "cancelled"), F.lit(True)) & in_time).select(
        F.col("id").alias("job_id"),
        F.greatest(F.coalesce(F.datediff(begin, today), F.lit(0)), F.lit(0)).alias("first"),
        F.coalesce(F.datediff(end, today), F.lit(NO_END)).alias("last"),
    )
    pairs = job_devices.where(F.col("status") == OPEN).select(F.col("id").alias("pair_id"), "job_id", "device_id")
    known = devices.select(F.col("id").alias("device_id"))
    return pairs.join(open_jobs, "job_id").join(known, "device_id", "left_semi").dropDuplicates(["pair_id"])


def undisputed(bookings: DataFrame) -> DataFrame:
    """Bookings that share no day with another one of the same device.

    Bookings that begin on one day dispute it, so one row per device and first day is compared, however many there are.
    """
    per_day = bookings.groupBy("device_id", "first").agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last"), F.min("pair_id").alias("pair_id"))
    days = Window.partitionBy("device_id").orderBy("first")
    earlier = F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1))
    free = F.coalesce(earlier < F.col("first"), F.lit(True)) & F.coalesce(F.lead("first").over(days) > F.col("last"), F.lit(True))
    return per_day.withColumn("free", free).where("free AND n = 1").select("pair_id", "device_id", "first", "last")


def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give waiting bookings the first device of their cell that is free on all their days.

    Rows come cell by cell: its devices, what is planned for them, then the waiting bookings.  Only one cell's devices and
    their planned days are held at a time.
    """
    cell, calendar = None, {}
    for batch in batches:
        placed = []
        rows = zip(*(batch[c].tolist() for c in ("product", "cell", "kind", "device_id", "pair_id", "first", "last")), strict=True)
        for product, number, kind, device, pair, first, last in rows:
            if cell != (product, number):
                cell, calendar = (product, number), {}
            if kind == DEVICE:
                calendar[device] = ([], [])
                continue
            for candidate in [device] if kind == PLANNED else calendar:
                firsts, lasts = calendar[candidate]
                at = bisect_right(firsts, last)
                if at == 0 or lasts[at - 1] < first:
                    firsts.insert(at, first)
                    lasts.insert(at, last)
                    if kind == WAITING:
                        placed.append((pair, candidate, first, last))
                    break
        yield pd.DataFrame(placed, columns=["pair_id", "device_id", "first", "last"])


def booking_plan(job_devices: DataFrame, jobs: DataFrame, devices: DataFrame, from_day, cell_devices: int = 1000) -> DataFrame:
    """pair_id, job_id, booked_device and planned_device of every booking that reaches ``from_day`` or later.

    A booking keeps its device if that is usable and undisputed.  The others take any usable device of the same product that
    is free on all their days, or none if there is none.  The devices of a product are dealt into cells of about
    ``cell_devices``, which are filled in parallel; a booking that finds no place in one cell tries the next, until it has
    tried all, so a large product takes more rounds only where it is overbooked.
    """
    devices = devices.dropDuplicates(["id"])
    shown = shown_spellings(devices, "name")
    # A device without a name is a product of its own.
    product = F.coalesce("_shown", F.concat(F.lit("\0"), F.col("id").cast("string")))
    named = materialize(
        devices.join(shown, F.col("name") == F.col("_spelling"), "left").select(
            F.col("id").alias("device_id"), product.alias("product"), F.coalesce(~F.col("status").isin("maintenance", "retired"), F.lit(True)).alias("usable")
        )
    )
    usable = named.where("usable")
    cells = usable.groupBy("product").agg(F.ceil(F.count(F.lit(1)) / cell_devices).cast("int").alias("cells"))
    usable = materialize(usable.join(cells, "product").select("device_id", "product", F.expr("int(pmod(xxhash64(device_id), cells))").alias("cell")))
    bookings = materialize(coming_bookings(job_devices, jobs, devices, from_day))
    planned = materialize(undisputed(bookings).join(usable.select("device_id"), "device_id", "left_semi").select("pair_id", "device_id", "first", "last"))
    waiting = materialize(
        bookings.join(planned, "pair_id", "left_anti").join(named, "device_id").join(cells, "product").select("pair_id", "product", "cells", "first", "last")
    )
    columns = ["product", "cell", "kind", "device_id", "pair_id", "first", "last"]
    zero = F.lit(0).cast("bigint")
    units = usable.select("product", "cell", F.lit(DEVICE).alias("kind"), "device_id", zero.alias("pair_id"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    turn = 0
    while not waiting.isEmpty():
        tried = waiting.withColumn("cell", F.expr(f"int(pmod(xxhash64(pair_id) + {turn}, cells))"))
        rows = (
            units.unionByName(planned.join(usable, "device_id").withColumn("kind", F.lit(PLANNED)).select(*columns))
            .join(tried.select("product", "cell").distinct(), ["product", "cell"], "left_semi")
            .unionByName(tried.withColumn("kind", F.lit(WAITING)).withColumn("device_id", zero).select(*columns))
        )
        ordered = rows.repartition("product", "cell").sortWithinPartitions("product", "cell", "kind", "first", "pair_id")
        placed = materialize(ordered.mapInPandas(place, planned.schema))
        planned = planned.unionByName(placed)
        turn += 1
        waiting = materialize(waiting.where(F.col("cells") > turn).join(placed, "pair_id", "left_anti"))
    plan = planned.select("pair_id", F.col("device_id").alias("planned_device"))
    return bookings.join(plan, "pair_id", "left").select("pair_id", "job_id", F.col("device_id").alias("booked_device"), "planned_device")
