"""What products are needed for, earn and cost.  A product is a device name under the loose rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.functions.ranking import prefix_sum
from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.time import date_lit, ts_lit
from assetflow.operators.base import OPEN
from assetflow.operators.rentals import shown_spellings

MONEY = "decimal(20,2)"
#: Twelve days, the stretch of time that one task sums up for a device or product.
STRETCH = 12 * 86_400 * 1_000_000


def product_of_device(devices: DataFrame) -> DataFrame:
    """device_id and product."""
    shown = sized_broadcast(shown_spellings(devices, "name"))
    return devices.join(shown, F.col("name") == F.col("_spelling")).select(F.col("id").alias("device_id"), F.col("_shown").alias("product"))


def _running(changes: DataFrame, key: str) -> DataFrame:
    """``changes`` (key, at, change) summed per moment, with their running sum ``level``."""
    per_moment = changes.groupBy(key, "at").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    moment = F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01"), F.col("at"))
    return prefix_sum(per_moment.withColumn("moment", moment), "change", "moment", [key], out="level", bucket_width=STRETCH)


def peak_demand(devices: DataFrame, job_devices: DataFrame) -> DataFrame:
    """The most devices of each product that were ever out at once, when first, and the number owned.

    A device is out from ``assigned_at`` until just before ``returned_at``, or without end while 'assigned'.  Running sums in
    stretches of time tell when each device goes out and comes back, whatever jobs overlap, and then how many of a product are out.
    """
    products = product_of_device(devices)
    open_ = F.coalesce(F.col("status") == OPEN, F.lit(False))
    out = job_devices.where(F.col("assigned_at").isNotNull() & (open_ | (F.col("returned_at") > F.col("assigned_at"))))
    changes = out.select("device_id", F.col("assigned_at").alias("at"), F.lit(1).alias("change")).unionByName(
        out.where(~open_).select("device_id", F.col("returned_at").alias("at"), F.lit(-1).alias("change"))
    )
    is_out, was_out = F.col("level") > 0, F.col("level") > F.col("change")
    moves = _running(changes, "device_id").select("device_id", "at", (is_out.cast("int") - was_out.cast("int")).alias("change"))
    levels = _running(moves.join(sized_broadcast(products), "device_id"), "product")
    peaks = levels.groupBy("product").agg(F.max(F.struct("level", (-F.col("moment")).alias("sooner"), "at")).alias("peak"))
    owned = products.groupBy("product").agg(F.count(F.lit(1)).alias("owned"))
    return owned.join(peaks, "product", "left").select(
        "product", "owned", F.coalesce("peak.level", F.lit(0)).cast("bigint").alias("peak_out"), F.col("peak.at").alias("peak_at")
    )


def product_profit(
    devices: DataFrame, job_devices: DataFrame, rates: DataFrame, maintenance_log: DataFrame, first_day, last_day
) -> DataFrame:
    """Per product, rental days and income, maintenance cost and profit from ``first_day`` to ``last_day``, both counted."""
    products = product_of_device(devices)
    first, last = date_lit(first_day), date_lit(last_day)
    begin, open_ = F.to_date("assigned_at"), F.coalesce(F.col("status") == OPEN, F.lit(False))
    end = F.when(~open_, F.to_date("returned_at"))
    rented = job_devices.where(begin.isNotNull() & (open_ | (end >= begin)))
    days = F.greatest(F.datediff(F.least(F.coalesce(end, last), last), F.greatest(begin, first)) + 1, F.lit(0))
    price = F.coalesce("custom_price", "itemcostperday", F.lit(0))
    lines = rented.select("device_id", "custom_price", days.alias("days")).where(F.col("days") > 0).join(sized_broadcast(rates), "device_id", "left")
    zero = F.lit(0).cast(MONEY)
    income = lines.select("device_id", "days", (F.col("days") * price).cast(MONEY).alias("income"), zero.alias("maintenance"))
    served = maintenance_log.where(F.to_date("performed_at").between(first, last))
    cost = served.select("device_id", F.lit(0).alias("days"), zero.alias("income"), F.coalesce("cost", F.lit(0)).cast(MONEY).alias("maintenance"))
    per_device = income.unionByName(cost).groupBy("device_id").agg(*[F.sum(c).alias(c) for c in ("days", "income", "maintenance")])
    sums = products.join(per_device, "device_id", "left").groupBy("product").agg(
        F.count(F.lit(1)).alias("devices"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("device_days"),
        *[F.coalesce(F.sum(c), zero).cast(MONEY).alias(c) for c in ("income", "maintenance")],
    )
    return sums.withColumn("profit", (F.col("income") - F.col("maintenance")).cast(MONEY))


def demand_forecast(devices: DataFrame, job_devices: DataFrame, first_day, last_day, weeks: int = 13) -> DataFrame:
    """Expected and actual rentals of each device type on each day from ``first_day`` to ``last_day``.

    A day's forecast is the mean of the same weekday over the last ``weeks`` weeks before ``first_day``; later rentals have no
    part in it.
    """
    first, last = date_lit(first_day), date_lit(last_day)
    shown = sized_broadcast(shown_spellings(devices, "type"))
    typed = devices.join(shown, F.col("type").eqNullSafe(F.col("_spelling"))).select(F.col("id").alias("device_id"), F.col("_shown").alias("type"))
    day = F.to_date("assigned_at")
    rentals = job_devices.where(day.between(F.date_sub(first, 7 * weeks), last)).select("device_id", day.alias("day"))
    counts = rentals.join(sized_broadcast(typed), "device_id").groupBy("type", "day").agg(F.count(F.lit(1)).alias("n"))
    # Each day of the forecast takes its own rentals and those of its weekday before the first day.
    past = F.col("day") < first
    ahead = F.pmod(F.datediff(F.col("day"), first), F.lit(7))
    same_weekday = F.sequence(F.date_add(first, ahead), F.greatest(last, F.date_add(first, ahead)), F.expr("INTERVAL 7 DAYS"))
    target = F.explode(F.when(past, same_weekday).otherwise(F.array("day")))
    parts = counts.select("type", target.alias("day"), F.when(past, F.col("n")).alias("before"), F.when(~past, F.col("n")).alias("actual"))
    grid = typed.select("type").distinct().select("type", F.explode(F.sequence(first, last)).alias("day"))
    nothing = F.lit(None).cast("long")
    return (
        parts.unionByName(grid.select("type", "day", nothing.alias("before"), nothing.alias("actual")))
        .where(F.col("day") <= last)
        .groupBy("day", "type")
        .agg(
            F.coalesce(F.sum("actual"), F.lit(0)).alias("actual"),
            (F.coalesce(F.sum("before"), F.lit(0)) / F.lit(weeks)).cast("double").alias("forecast"),
        )
    )
