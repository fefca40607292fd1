"""Assigning devices to jobs and returning them, replayed from a command log.

Rules, applied one command at a time in ``seq`` order:

* assign(job, device) succeeds when the job and the device exist, the device's
  current status is 'available' or NULL, and the pair was never stored nor
  assigned before (a returned pair stays blocked).  It adds an 'assigned' pair
  with note ``Assigned by <actor>`` and sets the device 'in_use'.
* return(job, device) always applies: an existing pair becomes 'returned'
  (``returned_at`` = ts, `` - Returned by <actor>`` appended to its note) and an
  existing device becomes 'available', whatever it was doing.
* Jobs touched by an applied command get ``device_count`` = their 'assigned' pairs.

How this runs in parallel.  A device's status only changes through its own
commands, and every return resets it to 'available'.  So each device's log
splits into *segments* between returns, and within a segment the first
eligible assign wins and blocks the rest.  The only link between segments is
that a pair that won once is blocked later.  ``replay`` therefore

1. numbers each command's segment with a running count of the device's
   earlier returns (bucketed prefix sums, no per-device window over the log),
2. picks the first eligible assign per (device, segment) with a grouped
   minimum, and
3. repeats step 2, blocking pairs that won in an earlier segment.  A device
   whose winners no longer change has the sequential result.  After
   ``MAX_ROUNDS`` rounds, the few devices that still change are read through in
   ``seq`` order, streaming their eligible assigns past a set of used jobs.

The rounds settle busy devices without gathering their logs into one task, and
the number of Spark jobs does not depend on the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.functions.ranking import prefix_sum
from assetflow.functions.sizing import sized_broadcast
from assetflow.functions.text import action_key
from assetflow.operators.base import left_join_present, presence
from assetflow.operators.constraints import next_ids

ASSIGN, RETURN = "assign", "return"
FREE_STATUSES = ("available",)
MAX_ROUNDS = 3


def command_log(commands: DataFrame, actions=(ASSIGN, RETURN)) -> DataFrame:
    """Distinct commands with a normalised ``act`` (assign, return or NULL for other verbs)."""
    act = action_key("action")
    return commands.distinct().withColumn(
        "act", F.when(act.isin(*actions), act)
    )


def _with_context(log: DataFrame, jobs: DataFrame, devices: DataFrame, job_devices: DataFrame) -> DataFrame:
    """Add job_exists, device_exists, status0 (stored device status) and pair_stored.

    Jobs and devices with ``since`` and ``until`` exist only for commands in between.
    """
    job_ids = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("job_exists"), *presence(jobs))
    device_rows = devices.select(
        F.col("id").alias("device_id"), F.lit(True).alias("device_exists"), F.col("status").alias("status0"), *presence(devices)
    )
    stored_pairs = job_devices.select("job_id", "device_id").distinct().withColumn("pair_stored", F.lit(True))
    out = left_join_present(log, sized_broadcast(job_ids), "job_id", ["job_exists"])
    out = left_join_present(out, sized_broadcast(device_rows), "device_id", ["device_exists", "status0"])
    out = out.join(stored_pairs, ["job_id", "device_id"], "left")
    for c in ("job_exists", "device_exists", "pair_stored"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    return out


def _winners(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("device_id", "seg").agg(F.min(F.struct("seq", "job_id")).alias("w")).select(
        "device_id", "seg", F.col("w.seq").alias("seq"), F.col("w.job_id").alias("job_id")
    )


def settle_winners(candidates: DataFrame) -> DataFrame:
    """Winning assigns per (device, segment), with pairs blocked once they won in an earlier segment.

    Each round is materialised together with a ``moved`` flag (the segment's
    winner differs from the previous round), so finding the devices that still
    change reads a small stored frame instead of comparing two plans.
    """
    candidates = materialize(candidates.select("device_id", "job_id", "seg", "seq"))
    winners = materialize(_winners(candidates))
    for _ in range(MAX_ROUNDS):
        # One row per pair: its earliest win blocks it in all later segments.
        earlier = winners.groupBy("device_id", "job_id").agg(F.min("seg").alias("won_seg"))
        free = candidates.join(earlier, ["device_id", "job_id"], "left").where(
            F.col("won_seg").isNull() | (F.col("won_seg") >= F.col("seg"))
        )
        before = winners.select("device_id", "seg", F.col("seq").alias("_before"))
        compared = materialize(
            _winners(free).join(before, ["device_id", "seg"], "full_outer").withColumn(
                "moved", ~F.col("seq").eqNullSafe(F.col("_before"))
            )
        )
        winners = compared.where(F.col("seq").isNotNull()).select("device_id", "seg", "seq", "job_id")
        moving = compared.where("moved").select("device_id").distinct()
        if moving.isEmpty():
            return winners
    settled = winners.join(moving, "device_id", "left_anti")
    return materialize(settled.unionByName(_winners_in_order(candidates.join(moving, "device_id", "left_semi"))))


def _winners_in_order(candidates: DataFrame) -> DataFrame:
    """Winning assigns found by reading each device's candidates once in ``seq`` order."""

    def read_through(batches):
        device, won_seg, used = None, None, set()
        for batch in batches:
            won = []
            for row in batch.itertuples(index=False):
                if row.device_id != device:
                    device, won_seg, used = row.device_id, None, set()
                if row.seg != won_seg and row.job_id not in used:
                    won_seg = row.seg
                    used.add(row.job_id)
                    won.append(True)
                else:
                    won.append(False)
            yield batch[won]

    ordered = candidates.select("device_id", "seg", "seq", "job_id").repartition("device_id").sortWithinPartitions(
        "device_id", "seq"
    )
    return ordered.mapInPandas(read_through, ordered.schema)


@dataclass
class Replay:
    decisions: DataFrame
    job_devices: DataFrame
    devices: DataFrame
    jobs: DataFrame
    device_state: DataFrame


def _note_after_returns(note, returns_sorted):
    """Append `` - Returned by <actor>`` once per return, in order (a NULL actor makes the note NULL)."""
    return F.aggregate(
        returns_sorted,
        note,
        lambda acc, r: F.concat(F.coalesce(acc, F.lit("")), F.lit(" - Returned by "), r["actor"]),
    )


def replay(
    commands: DataFrame,
    jobs: DataFrame,
    devices: DataFrame,
    job_devices: DataFrame,
    actions=(ASSIGN, RETURN),
) -> Replay:
    """Apply the command log in seq order; see the module docstring for the rules."""
    log = _with_context(command_log(commands, actions), jobs, devices, job_devices)
    log = materialize(log)
    with_device = log.where(F.col("device_id").isNotNull() & F.col("act").isNotNull())
    if RETURN in actions:
        is_return = (F.col("act") == RETURN).cast("long")
        segmented = prefix_sum(
            with_device.withColumn("_ret", is_return), "_ret", "seq", ["device_id"], out="seg", inclusive=False
        )
    else:
        # Without returns every command falls in a device's first segment.
        segmented = with_device.withColumn("seg", F.lit(0).cast("long"))
    free_at_start = F.col("status0").isNull() | F.col("status0").isin(*FREE_STATUSES)
    candidates = segmented.where(
        (F.col("act") == ASSIGN)
        & F.col("job_exists")
        & F.col("device_exists")
        & ~F.col("pair_stored")
        & ((F.col("seg") > 0) | free_at_start)
    )
    if ASSIGN not in actions:
        winners = candidates.select("device_id", "seg", "seq", "job_id")
    elif RETURN not in actions:
        # One segment per device: its first eligible assign wins, with nothing earlier to block it.
        winners = materialize(_winners(candidates.select("device_id", "job_id", "seg", "seq")))
    else:
        winners = settle_winners(candidates)
    won = winners.select("seq", F.lit(True).alias("won"))

    # Returns: matched when the pair is stored or won earlier in the log.
    won_pairs = winners.select("device_id", "job_id", F.col("seq").alias("won_seq"))
    returns = log.where(F.col("act") == RETURN).join(won_pairs, ["device_id", "job_id"], "left")
    returns = returns.withColumn(
        "matched", F.col("pair_stored") | F.coalesce(F.col("won_seq") < F.col("seq"), F.lit(False))
    )

    decided = log.join(won, "seq", "left").join(returns.select("seq", "matched"), "seq", "left")
    outcome = (
        F.when(F.col("act") == RETURN, F.lit("returned"))
        .when(F.col("won").isNotNull(), F.lit("assigned"))
        .otherwise(F.lit("rejected"))
    )
    reason = (
        F.when(F.col("act").isNull(), F.lit("unknown action"))
        .when(F.col("act") == RETURN, F.lit(None))
        .when(F.col("won").isNotNull(), F.lit(None))
        .when(~F.col("job_exists"), F.lit("job does not exist"))
        .when(~F.col("device_exists"), F.lit("device does not exist"))
        .when(F.col("pair_stored"), F.lit("pair was assigned before"))
        .otherwise(F.lit("device not available or pair used earlier in the log"))
    )
    decisions = materialize(
        decided.select(
            "seq", "ts", "act", "job_id", "device_id", "actor", "custom_price",
            outcome.alias("outcome"), reason.cast("string").alias("reason"),
            F.when(F.col("act") == RETURN, F.col("matched")).alias("matched"),
            F.col("device_exists"), F.col("job_exists"),
        )
    )

    job_devices_new, devices_new, jobs_new, device_state = apply_decisions(decisions, jobs, devices, job_devices)
    return Replay(decisions, job_devices_new, devices_new, jobs_new, device_state)


def apply_decisions(
    decisions: DataFrame, jobs: DataFrame, devices: DataFrame, job_devices: DataFrame, highest: DataFrame | None = None
):
    """New job_devices, devices and jobs snapshots and the per-device state from decided commands.

    It is enough to pass the jobs and devices that the decisions name and all pairs of these jobs, with ``highest``, the
    largest id of all pairs (one row).

    ``decisions`` holds seq, ts, act, job_id, device_id, actor, custom_price,
    outcome ('assigned', 'returned' or 'rejected'), device_exists and job_exists.
    """
    # New pairs from winning assigns.
    new_pairs = next_ids(
        decisions.where(F.col("outcome") == "assigned").select("seq", "ts", "job_id", "device_id", "actor", "custom_price"),
        job_devices,
        highest=highest,
    ).select(
        "id", "job_id", "device_id", F.col("ts").alias("assigned_at"),
        F.lit(None).cast("timestamp_ntz").alias("returned_at"),
        F.lit("assigned").alias("status"),
        F.concat(F.lit("Assigned by "), F.col("actor")).alias("notes"),
        "custom_price", F.col("seq").alias("_created_seq"),
    )
    all_pairs = job_devices.withColumn("_created_seq", F.lit(-1).cast("long")).unionByName(new_pairs)

    # Apply returns to pairs created before them.
    rets = decisions.where((F.col("act") == RETURN) & (F.col("outcome") == "returned")).select(
        "job_id", "device_id", F.col("seq").alias("_rseq"), F.col("ts").alias("_rts"), F.col("actor").alias("_ractor")
    )
    per_pair = all_pairs.select("id", "job_id", "device_id", "_created_seq").join(rets, ["job_id", "device_id"]).where(
        F.col("_rseq") > F.col("_created_seq")
    ).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rseq").alias("seq"), F.col("_ractor").alias("actor")))).alias("_rets"),
        F.max_by("_rts", "_rseq").alias("_last_ts"),
        F.min("_rseq").alias("_first_rseq"),
    )
    updated = all_pairs.join(per_pair, "id", "left")
    returned = F.col("_rets").isNotNull()
    new_job_devices = updated.select(
        "id", "job_id", "device_id", "assigned_at",
        F.when(returned, F.col("_last_ts")).otherwise(F.col("returned_at")).alias("returned_at"),
        F.when(returned, F.lit("returned")).otherwise(F.col("status")).alias("status"),
        F.when(returned, _note_after_returns(F.col("notes"), F.col("_rets"))).otherwise(F.col("notes")).alias("notes"),
        "custom_price",
        # The return that closed an open pair; later returns of the pair change no count.
        F.when(returned & (F.col("status") == "assigned"), F.col("_first_rseq")).alias("_closed_seq"),
    )
    with_closing = materialize(new_job_devices)
    new_job_devices = with_closing.drop("_closed_seq")

    # Device status after the last applied command.
    events = decisions.where(F.col("device_exists") & F.col("outcome").isin("assigned", "returned"))
    last = events.groupBy("device_id").agg(F.max_by(F.struct("outcome", "ts"), "seq").alias("_last"))
    dev = devices.join(last.withColumnRenamed("device_id", "id"), "id", "left")
    new_devices = dev.select(
        *[
            F.when(F.col("_last").isNull(), F.col("status"))
            .when(F.col("_last.outcome") == "assigned", F.lit("in_use"))
            .otherwise(F.lit("available")).alias("status")
            if c == "status"
            else F.when(F.col("_last").isNotNull(), F.col("_last.ts")).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in devices.columns
        ]
    )

    # Touched jobs are recounted from the new pairs.
    open_now = new_job_devices.where(F.col("status") == "assigned")
    per_job = open_now.groupBy(F.col("job_id").alias("id")).agg(F.count(F.lit(1)).alias("_open"))
    touched = count_changes(decisions, job_devices, with_closing)
    jb = jobs.join(touched, "id", "left").join(per_job, "id", "left")
    first_differs = ~F.col("_first_count").eqNullSafe(F.col("device_count"))
    moved_at = (
        F.when(F.col("_last_change.seq") > F.col("_first_seq"), F.col("_last_change.ts"))
        .when(F.col("_first_seq").isNotNull() & first_differs, F.col("_first_ts"))
        .otherwise(F.col("updated_at"))
    )
    recounted = F.when(F.col("_first_seq").isNotNull(), F.coalesce(F.col("_open"), F.lit(0)).cast("int")).otherwise(
        F.col("device_count")
    )
    new_jobs = jb.select(
        *[
            recounted.alias(c) if c == "device_count" else moved_at.alias(c) if c == "updated_at" else F.col(c)
            for c in jobs.columns
        ]
    )

    named = decisions.where(F.col("device_exists")).select("device_id").distinct()
    open_per_device = open_now.groupBy("device_id").agg(F.count(F.lit(1)).alias("open_pairs"))
    device_state = (
        named.join(new_devices.select(F.col("id").alias("device_id"), "status"), "device_id")
        .join(open_per_device, "device_id", "left")
        .select("device_id", "status", F.coalesce(F.col("open_pairs"), F.lit(0)).cast("bigint").alias("open_pairs"))
    )
    return new_job_devices, new_devices, new_jobs, device_state


def count_changes(decisions: DataFrame, job_devices: DataFrame, with_closing: DataFrame) -> DataFrame:
    """Per job named by an applied command, what decides when its device count last changed.

    ``_first_seq``, ``_first_ts`` and ``_first_count`` describe the count after the
    job's first command, which may correct a stale stored count; ``_last_change``
    (seq, ts) is the last command that added or closed a pair.  Plain
    aggregates give these, so no job's log is read in order.
    """
    closed = with_closing.where(F.col("_closed_seq").isNotNull()).groupBy(F.col("_closed_seq").alias("seq")).agg(
        F.count(F.lit(1)).alias("_closed")
    )
    applied = decisions.where(F.col("job_exists") & F.col("outcome").isin("assigned", "returned")).join(closed, "seq", "left")
    delta = F.when(F.col("outcome") == "assigned", F.lit(1)).otherwise(-F.coalesce(F.col("_closed"), F.lit(0)))
    per_job = applied.withColumn("_delta", delta).groupBy(F.col("job_id").alias("id")).agg(
        F.min(F.struct("seq", "ts", "_delta")).alias("_first"),
        F.max(F.when(F.col("_delta") != 0, F.struct("seq", "ts"))).alias("_last_change"),
    )
    before = job_devices.where(F.col("status") == "assigned").groupBy(F.col("job_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_open_before")
    )
    return per_job.join(before, "id", "left").select(
        "id", "_last_change",
        F.col("_first.seq").alias("_first_seq"),
        F.col("_first.ts").alias("_first_ts"),
        (F.coalesce(F.col("_open_before"), F.lit(0)) + F.col("_first._delta")).alias("_first_count"),
    )


def assign_devices(commands, jobs, devices, job_devices) -> Replay:
    """Assign commands only; other commands are ignored."""
    return replay(commands.where(action_key("action") == ASSIGN), jobs, devices, job_devices, actions=(ASSIGN,))


def added_pairs(result: Replay) -> DataFrame:
    """The pairs added by accepted assigns, as add_job_devices reports them."""
    return result.decisions.where(F.col("outcome") == "assigned").select(
        "job_id", "device_id", "custom_price",
        F.lit("assigned").alias("status"),
        F.col("ts").alias("assigned_at"),
        F.concat(F.lit("Assigned by "), F.col("actor")).alias("notes"),
    )


def return_devices(commands, jobs, devices, job_devices) -> Replay:
    """Return commands only: every one applies, none is refused."""
    return replay(commands.where(action_key("action") == RETURN), jobs, devices, job_devices, actions=(RETURN,))


def remove_job_devices(commands: DataFrame, jobs: DataFrame, devices: DataFrame, job_devices: DataFrame):
    """Delete the pairs named by return commands; recount their jobs and free devices left with no open pair.

    Returns (outcome, tables) where outcome has job_id, device_id, removed.
    """
    log = command_log(commands).where(F.col("act") == RETURN)
    pairs = log.groupBy("job_id", "device_id").agg(F.min("seq").alias("_seq"), F.min_by("ts", "seq").alias("_ts"))
    stored = job_devices.groupBy("job_id", "device_id").agg(
        F.lit(True).alias("removed"), F.coalesce(F.bool_or(F.col("status") == "assigned"), F.lit(False)).alias("_was_open")
    )
    outcome = pairs.join(stored, ["job_id", "device_id"], "left").withColumn("removed", F.coalesce(F.col("removed"), F.lit(False)))
    found = materialize(outcome)
    outcome = found.select("job_id", "device_id", "removed")
    removed = found.where("removed")
    kept = job_devices.join(removed, ["job_id", "device_id"], "left_anti")
    open_now = kept.where(F.col("status") == "assigned")
    # A job's updated_at moves to the last removal of an open pair, or to the first removal if that corrects a stale count.
    lost_jobs = removed.groupBy(F.col("job_id").alias("id")).agg(
        F.lit(True).alias("_lost"),
        F.max(F.when(F.col("_was_open"), F.struct("_seq", "_ts")))["_ts"].alias("_last"),
        F.min(F.struct("_seq", "_ts"))["_ts"].alias("_first"),
    )
    recount = F.coalesce(F.col("_open"), F.lit(0)).cast("int")
    corrected = F.when(~F.col("device_count").eqNullSafe(recount), F.col("_first"))
    per_job = open_now.groupBy(F.col("job_id").alias("id")).agg(F.count(F.lit(1)).alias("_open"))
    jb = jobs.join(lost_jobs, "id", "left").join(per_job, "id", "left")
    new_jobs = jb.select(
        *[
            F.when(F.col("_lost").isNotNull(), recount).otherwise(F.col(c)).alias(c)
            if c == "device_count"
            else F.coalesce(F.col("_last"), corrected, F.col(c)).alias(c)
            if c == "updated_at"
            else F.col(c)
            for c in jobs.columns
        ]
    )
    still_open = open_now.select(F.col("device_id").alias("id")).distinct().withColumn("_open_dev", F.lit(True))
    lost_devices = removed.select(F.col("device_id").alias("id")).distinct().withColumn("_lost_dev", F.lit(True))
    dv = devices.join(lost_devices, "id", "left").join(still_open, "id", "left")
    freed = F.col("_lost_dev").isNotNull() & (F.col("status") == "in_use") & F.col("_open_dev").isNull()
    new_devices = dv.select(
        *[
            F.when(freed, F.lit("available")).otherwise(F.col(c)).alias(c)
            if c == "status"
            else F.col(c)
            for c in devices.columns
        ]
    )
    return outcome, {"job_devices": kept, "jobs": new_jobs, "devices": new_devices}
