"""Rental business: overdue returns, monthly invoices, equipment sets, free devices and scan attribution."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.text import code_in, loose
from assetflow.functions.time import calendar_days, date_lit, ts_lit
from assetflow.operators.base import OPEN, distinct_scans, left_join_nullable_key, open_pairs

MONEY = "decimal(20,2)"
PERIOD_DAYS = 28


def shown_spellings(df: DataFrame, column: str) -> DataFrame:
    """Each distinct spelling (``_spelling``) with the smallest one of its loose group (``_shown``).

    The window runs over distinct spellings only, never over the rows themselves.
    """
    spellings = df.select(F.col(column).alias("_spelling")).distinct()
    group = Window.partitionBy(loose("_spelling"))
    return spellings.withColumn("_shown", F.min("_spelling").over(group))


def overdue_returns(job_devices: DataFrame, jobs: DataFrame, devices: DataFrame, as_of) -> DataFrame:
    """Open assignments whose job ended before ``as_of``, with the customer and the days since then."""
    ended = jobs.where(F.col("endDate") < ts_lit(as_of)).select(F.col("id").alias("job_id"), "jobID", "kunde", "endDate")
    late = open_pairs(job_devices).select(F.col("id").alias("pair_id"), "job_id", "device_id").join(
        sized_broadcast(ended), "job_id"
    )
    names = devices.select(F.col("id").alias("device_id"), "name")
    return left_join_nullable_key(late, sized_broadcast(names), "device_id", ["name"]).select(
        "pair_id", "job_id", "jobID", "kunde", "device_id", "name",
        F.col("endDate").alias("due"),
        calendar_days("endDate", ts_lit(as_of)).alias("days_late"),
    )


def month_rentals(job_devices: DataFrame, jobs: DataFrame, rates: DataFrame, first_day, last_day) -> DataFrame:
    """Each rental of an existing job with its billable days in the month, daily price and any problem.

    Both ends of a rental count as days.  ``problem`` says why a rental cannot
    be billed, or that a billed one has no price and costs 0.
    """
    first, last = date_lit(first_day), date_lit(last_day)
    out = F.coalesce(F.col("status") == OPEN, F.lit(False))
    begin, end = F.to_date("assigned_at"), F.to_date("returned_at")
    problem = (
        F.when(begin.isNull(), "no assignment time")
        .when(out, F.lit(None))
        .when(end.isNull(), "no return time")
        .when(end < begin, "returned before it was assigned")
    )
    until = F.when(out, last).otherwise(F.least(end, last))
    days = F.greatest(F.datediff(until, F.greatest(begin, first)) + 1, F.lit(0))
    rentals = job_devices.select(
        F.col("id").alias("pair_id"), "job_id", "device_id", "custom_price",
        problem.alias("problem"),
        F.when(problem.isNull(), days).otherwise(0).cast("bigint").alias("days"),
    )
    customers = jobs.select(F.col("id").alias("job_id"), "jobID", "kunde")
    priced = left_join_nullable_key(
        rentals.join(sized_broadcast(customers), "job_id"), sized_broadcast(rates), "device_id", ["itemcostperday"]
    )
    price = F.coalesce("custom_price", "itemcostperday")
    unpriced = F.when((F.col("days") > 0) & price.isNull(), "no price")
    return priced.select(
        "pair_id", "job_id", "jobID", "kunde", "device_id", "days",
        F.coalesce(price, F.lit(0).cast("decimal(10,2)")).alias("price"),
        F.coalesce("problem", unpriced).alias("problem"),
    )


def monthly_invoices(rentals: DataFrame) -> DataFrame:
    """One invoice per job with rental days in the month, from ``month_rentals``."""
    return rentals.where(F.col("days") > 0).groupBy("job_id").agg(
        F.first("jobID").alias("jobID"),
        F.first("kunde").alias("kunde"),
        F.count(F.lit(1)).alias("rentals"),
        F.sum("days").alias("device_days"),
        F.sum(F.col("price") * F.col("days")).cast(MONEY).alias("amount"),
    )


def rented_together(job_devices: DataFrame, devices: DataFrame) -> DataFrame:
    """Pairs of products on the same jobs, with the lift over chance.

    A product is a device name under the loose rule.  Each job first shrinks to
    its distinct products, so several units of one product pair up only once.
    """
    names = devices.where(F.col("name").isNotNull())
    products = names.join(
        sized_broadcast(shown_spellings(names, "name")), F.col("name") == F.col("_spelling")
    ).select(F.col("id").alias("device_id"), F.col("_shown").alias("product"))
    on_job = materialize(
        job_devices.where(F.col("job_id").isNotNull())
        .select("job_id", "device_id")
        .join(sized_broadcast(products), "device_id")
        .select("job_id", "product")
        .distinct()
    )
    total = on_job.select("job_id").distinct().count()
    per_product = on_job.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("n"))
    left = on_job.select("job_id", F.col("product").alias("product_a"))
    right = on_job.select("job_id", F.col("product").alias("product_b"))
    pairs = (
        left.join(right, "job_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    counted = pairs.join(
        sized_broadcast(per_product.select(F.col("product").alias("product_a"), F.col("n").alias("_a"))), "product_a"
    ).join(sized_broadcast(per_product.select(F.col("product").alias("product_b"), F.col("n").alias("_b"))), "product_b")
    lift = F.col("jobs") * F.lit(float(total)) / (F.col("_a") * F.col("_b"))
    return counted.select("product_a", "product_b", "jobs", lift.alias("lift"))


def availability_forecast(devices: DataFrame, job_devices: DataFrame, jobs: DataFrame, first_day, last_day) -> DataFrame:
    """Usable, booked and free devices of each type on each day from ``first_day`` to ``last_day``."""
    first, last = date_lit(first_day), date_lit(last_day)
    unusable = F.coalesce(code_in("status", ("retired", "maintenance")), F.lit(False))
    usable = devices.where(~unusable).select(F.col("id").alias("device_id"), "type")
    typed = usable.join(
        sized_broadcast(shown_spellings(usable, "type")), F.col("type").eqNullSafe(F.col("_spelling"))
    ).select("device_id", F.col("_shown").alias("type"))

    over = F.coalesce(code_in("status", ("completed", "cancelled")), F.lit(False))
    begin = F.greatest(F.coalesce(F.to_date("startDate"), first), first)
    end = F.least(F.coalesce(F.to_date("endDate"), last), last)
    running = jobs.where(~over).select(F.col("id").alias("job_id"), begin.alias("_from"), end.alias("_to"))
    booked_days = (
        open_pairs(job_devices)
        .select("job_id", "device_id")
        .join(sized_broadcast(running.where(F.col("_from") <= F.col("_to"))), "job_id")
        .select("device_id", F.explode(F.sequence("_from", "_to")).alias("day"))
        .distinct()
    )
    booked = booked_days.join(sized_broadcast(typed), "device_id").groupBy("day", "type").agg(
        F.count(F.lit(1)).alias("booked")
    )
    per_type = typed.groupBy("type").agg(F.count(F.lit(1)).alias("usable"))
    grid = per_type.select(F.explode(F.sequence(first, last)).alias("day"), "type", "usable")
    b = booked.select(F.col("day").alias("_day"), F.col("type").alias("_type"), "booked")
    taken = F.coalesce("booked", F.lit(0)).cast("bigint")
    return grid.join(b, (F.col("day") == F.col("_day")) & F.col("type").eqNullSafe(F.col("_type")), "left").select(
        "day", "type", "usable", taken.alias("booked"), (F.col("usable") - taken).alias("free")
    )


def _period(c: str | Column) -> Column:
    return F.floor(F.unix_date(F.to_date(c)) / PERIOD_DAYS)


def jobs_of_scans(scans: DataFrame, job_devices: DataFrame) -> DataFrame:
    """scan ``id`` and ``job_id`` for scans without a job whose device was out on one at that moment.

    Of several assignments the latest counts, then the highest id.  The scans and
    assignments of a device are read through once in the order of their times, so
    the work grows with their number and not with their pairs.  Each period of
    four weeks is read by itself: a device scanned very often spreads over many tasks.
    """
    missing = scans.where(
        F.col("job_id").isNull() & F.col("device_id").isNotNull() & F.col("scan_timestamp").isNotNull()
    ).select("device_id", F.col("scan_timestamp").alias("at"), "id")
    first, last = (F.lit(t).cast("timestamp_ntz") for t in missing.agg(F.min("at"), F.max("at")).first())
    still_out = F.coalesce(F.col("status") == OPEN, F.lit(False))
    held = job_devices.select(
        "device_id",
        F.col("assigned_at").alias("at"),
        "id",
        F.when(still_out | (F.col("returned_at") > last), last).otherwise(F.col("returned_at")).alias("until"),
        F.col("job_id").alias("found"),
    ).where(F.col("device_id").isNotNull() & (F.col("at") <= F.col("until")) & (F.col("until") >= first))
    by_period = held.withColumn("period", F.explode(F.sequence(_period(F.greatest("at", first)), _period("until"))))
    events = by_period.unionByName(missing.withColumn("period", _period("at")), allowMissingColumns=True)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, out = None, []  # assignments that may hold a later scan, the latest last; each ends before those below it
        for batch in batches:
            columns = [batch.column(c).cast(pa.int64()).to_pylist() for c in ("device_id", "period", "at", "id", "until", "found")]
            rows = []
            for device, period, at, key, until, found in zip(*columns, strict=True):
                if (device, period) != group:
                    group, out = (device, period), []
                if until is None:
                    while out and out[-1][0] < at:
                        out.pop()
                    if out:
                        rows.append((key, *out[-1][1:]))
                else:
                    while out and out[-1][0] <= until:
                        out.pop()
                    out.append((until, at, key, found))
            ids, *pair = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = (pa.timestamp("us"), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, pa.int64()).cast(k) for c, k in zip(pair, kinds, strict=True))],
                ["id", "assigned_at", "pair_id", "found"],
            )

    ordered = events.repartition("device_id", "period").sortWithinPartitions(
        "device_id", "period", "at", F.col("until").isNull(), "id"
    )
    pairs = ordered.mapInArrow(holders, "id long, assigned_at timestamp_ntz, pair_id long, found long")
    latest = pairs.groupBy("id").agg(F.max(F.struct("assigned_at", "pair_id", "found")).alias("pair"))
    return latest.select("id", F.col("pair.found").alias("found"))


def attribute_scans(scans: DataFrame, found: DataFrame) -> DataFrame:
    """The scan log with missing job ids filled from ``found``, plus ``source``: stored, derived or none."""
    # Dealt by id first, the rows stay where they are for both steps.
    joined = distinct_scans(scans.repartition("id")).join(found, "id", "left")
    source = F.when(F.col("job_id").isNotNull(), "stored").when(F.col("found").isNotNull(), "derived").otherwise("none")
    filled = [F.coalesce("job_id", "found").alias(c) if c == "job_id" else F.col(c) for c in scans.columns]
    return joined.select(*filled, source.alias("source"))
