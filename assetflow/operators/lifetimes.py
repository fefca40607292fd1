"""Which job held a booking number, and which device a barcode, while requests came and went.

Requests apply in ``seq`` order.  A create is refused while a present row has its key,
and a delete frees the key of the row it removes, so a key can be held by one row after
another.  New rows take ids in order of acceptance, and a later delete may name such an id.

Two steps keep this parallel:

* ``settle`` first decides all creates as if no delete named a new row.  The ids that follow
  tell which deletes do, and the creates are decided again with those in place, until nothing
  moves.  A request depends only on earlier ones, so every pass settles at least the first request
  that was wrong, and a state that no pass changes is the one that applying the requests one by one gives.
* Booking numbers count the present jobs of a day.  Creates that need a number and have nothing else between
  them form a run, which takes numbers upwards until it meets one that is held.  Only the runs' sizes and the
  events between them are read in order; the numbers within a run follow from ranks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.functions.ranking import prefix_sum
from assetflow.functions.shipping import ship_by_value
from assetflow.functions.sizing import sized_broadcast
from assetflow.operators.constraints import booking_number, next_ids

#: Above every seq: the row is never deleted.
NEVER = 2**63 - 1


def stored_rows(rows: DataFrame, deletes: DataFrame) -> DataFrame:
    """``rows`` (id, ...) with ``until``, the seq of the first delete that names them, or ``NEVER``."""
    first = deletes.where(F.col("target_id").isNotNull()).groupBy(F.col("target_id").alias("id")).agg(F.min("seq").alias("until"))
    return rows.join(sized_broadcast(first), "id", "left").withColumn("until", F.coalesce("until", F.lit(NEVER)))


def free_keys(creates: DataFrame, holders: DataFrame) -> DataFrame:
    """The creates (seq, key, until) that find their key free.

    ``holders`` (key, until) are the stored rows; ``until`` of a create is the seq of the delete that would remove its row.
    """
    held = holders.groupBy("key").agg(F.max("until").alias("held"))
    open_ = creates.join(held, "key", "left").where(F.coalesce(F.col("seq") > F.col("held"), F.lit(True))).select("seq", "key", "until")
    # Where no new row is deleted, the first create keeps the key.  Other keys are read through in order.
    firsts = open_.groupBy("key").agg(F.min("seq").alias("seq"), F.min("until").alias("soonest"))
    lasting = firsts.where(F.col("soonest") == NEVER).select("seq")
    passed_on = sized_broadcast(firsts.where(F.col("soonest") < NEVER).select("key"))

    def holders_in_order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, -1
        for frame in frames:
            accepted = []
            for row in frame.itertuples(index=False):
                if row.key != key:
                    key, held = row.key, -1
                free = row.seq > held
                held = row.until if free else held
                accepted.append(free)
            yield frame.loc[accepted, ["seq"]]

    ordered = open_.join(passed_on, "key", "left_semi").repartition("key").sortWithinPartitions("key", "seq")
    return lasting.unionByName(ordered.mapInPandas(holders_in_order, "seq long"))


class HeldNumbers:
    """The numbers of a day that present jobs have, as ranges."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def __contains__(self, number: int) -> bool:
        at = bisect_right(self.starts, number) - 1
        return at >= 0 and self.ends[at] >= number

    def free_after(self, count: int) -> int:
        """How many numbers from ``count + 1`` on are free."""
        if count + 1 in self:
            return 0
        at = bisect_right(self.starts, count)
        return self.starts[at] - count - 1 if at < len(self.starts) else NEVER

    def add(self, first: int, last: int) -> None:
        at = bisect_right(self.starts, first)
        self.starts.insert(at, first)
        self.ends.insert(at, last)

    def remove(self, number: int) -> None:
        at = bisect_right(self.starts, number) - 1
        first, last = self.starts.pop(at), self.ends.pop(at)
        if number < last:
            self.starts.insert(at, number + 1)
            self.ends.insert(at, last)
        if first < number:
            self.starts.insert(at, first)
            self.ends.insert(at, number - 1)


NO_DAY = -(2**31)
#: What an event may carry besides its seq and kind, with the values of those that don't.
EVENT_FIELDS = {
    "day": (NO_DAY, "int"), "number_day": (NO_DAY, "int"), "number": (0, "long"),
    "run": (0, "long"), "place": (0, "long"), "size": (0, "long"),
}
VERDICTS = "seq long, day int, run long, before long, last long"
#: More than the creates of a day.
RANKS = 1 << 31


def number_days(events: pd.DataFrame) -> pd.DataFrame:
    """Read the events of a group of linked days in order.

    The creates of a run are known by their places among the day's.  Returns one row per run (day, run, what to add to a
    place for its number, and the last place that is accepted) and one per accepted create with a number of its own (seq).
    """
    count: dict[int, int] = defaultdict(int)
    held: dict[int, HeldNumbers] = defaultdict(HeldNumbers)
    runs, named, out = {}, {}, []
    for e in events.sort_values("seq", kind="stable").itertuples(index=False):
        if e.kind == "stored jobs":
            count[e.day] += e.size
        elif e.kind == "stored number":
            held[e.number_day].add(e.number, e.number)
        elif e.kind == "number freed":
            held[e.number_day].remove(e.number)
        elif e.kind == "stored job gone":
            count[e.day] -= 1
        elif e.kind == "run":
            start, size = count[e.day], min(e.size, held[e.day].free_after(count[e.day]))
            if size:
                held[e.day].add(start + 1, start + size)
            count[e.day] += size
            runs[e.day, e.run] = start - e.place + 1, e.place + size - 1
            out.append((None, e.day, e.run, *runs[e.day, e.run]))
        elif e.kind == "named":
            if e.number_day != NO_DAY:
                if e.number in held[e.number_day]:
                    continue
                held[e.number_day].add(e.number, e.number)
            count[e.day] += 1
            named[e.seq] = e.day, e.number_day, e.number
            out.append((e.seq, None, None, None, None))
        elif e.kind == "named gone":
            if e.place in named:
                day, number_day, number = named.pop(e.place)
                count[day] -= 1
                if number_day != NO_DAY:
                    held[number_day].remove(number)
        else:  # a job of a run is gone
            before, last = runs[e.day, e.run]
            if e.place <= last:
                count[e.day] -= 1
                held[e.day].remove(before + e.place)
    columns = list(zip(*out, strict=True)) or [[]] * 5
    names = ("seq", "day", "run", "before", "last")
    return pd.DataFrame({n: pd.array(c, dtype="Int32" if n == "day" else "Int64") for n, c in zip(names, columns, strict=True)})


def number_place(key: Column) -> tuple[Column, Column]:
    """The day and the place in it that a booking number (without case) stands for; NULL for numbers of other forms."""
    pattern = r"^job([0-9]{8})([0-9]{3}|[1-9][0-9]{3,15})$"
    day = F.try_to_date(F.nullif(F.regexp_extract(key, pattern, 1), F.lit("")), "yyyyMMdd")
    return F.unix_date(day), F.when(day.isNotNull(), F.regexp_extract(key, pattern, 2).cast("long"))


def linked_days(links: DataFrame) -> DataFrame:
    """day, grp: groups of days linked by creates that name another day's number.

    There is at most one row per pair of calendar days, so a union-find on the driver resolves them.
    """
    parent: dict[int, int] = {}

    def find(day: int) -> int:
        while parent.setdefault(day, day) != day:
            parent[day] = parent[parent[day]]
            day = parent[day]
        return day

    for a, b in links.distinct().collect():
        parent[find(a)] = find(b)
    return links.sparkSession.createDataFrame([(d, find(d)) for d in parent], "day int, grp int")


def number_jobs(creates: DataFrame, stored: DataFrame) -> DataFrame:
    """The accepted creates with their booking numbers: seq, jobID.

    ``creates`` has seq, day (a date), given (the requested number, or NULL), key (``given`` without case) and until;
    ``stored`` has day, key and until of the stored jobs.
    """
    number_day, number = number_place(F.col("key"))
    rows = creates.withColumn("day", F.unix_date("day")).withColumn("number_day", number_day).withColumn("number", number)
    rows = materialize(rows)
    old = stored.select(F.unix_date("day").alias("day"), "key", "until", number_day.alias("number_day"), number.alias("number"))
    own, unnamed = rows.where(F.col("key").isNotNull()), rows.where(F.col("key").isNull())
    other_form = F.col("number_day").isNull()
    free = free_keys(own.where(other_form), old.where(other_form).select("key", "until"))
    own = materialize(own.join(free.withColumn("free", F.lit(True)), "seq", "left").where(~other_form | F.col("free")).drop("free"))

    # Of the stored jobs matter those that a create counts, and the numbers that it can meet: those it names, and those
    # between the fewest and the most jobs that its day can come to.
    made = rows.groupBy("day").agg(F.count(F.lit(1)).alias("made"))
    counted = materialize(old.join(sized_broadcast(made), "day", "left_semi").select("day", "until"))
    sizes = counted.groupBy("day").agg(F.count(F.lit(1)).alias("size"), F.count_if(F.col("until") < NEVER).alias("lost"))
    reach = made.join(sizes, "day", "left").select(
        F.col("day").alias("number_day"),
        F.coalesce(F.col("size") - F.col("lost"), F.lit(0)).alias("low"),
        (F.coalesce("size", F.lit(0)) + F.col("made")).alias("high"),
    )
    met = old.join(sized_broadcast(reach), "number_day").where((F.col("number") > F.col("low")) & (F.col("number") <= F.col("high")))
    asked = old.join(sized_broadcast(own.select("number_day", "number").distinct()), ["number_day", "number"], "left_semi")
    columns = ["number_day", "number", "until"]
    numbers = materialize(
        met.select(*columns).unionByName(asked.select(*columns)).groupBy("number_day", "number").agg(F.max("until").alias("until"))
    )
    gone = rows.where(F.col("until") < NEVER)
    breaks = (
        own.select("day", "seq")
        .unionByName(own.where(~other_form).select(F.col("number_day").alias("day"), "seq"))
        .unionByName(counted.where(F.col("until") < NEVER).select("day", F.col("until").alias("seq")))
        .unionByName(numbers.where(F.col("until") < NEVER).select(F.col("number_day").alias("day"), F.col("until").alias("seq")))
        .unionByName(gone.select("day", F.col("until").alias("seq")))
        .unionByName(gone.where(~other_form).select(F.col("number_day").alias("day"), F.col("until").alias("seq")))
        .distinct()
    )
    # One running sum tells both the number of events before a create (its run) and its rank among the day's creates.
    placed = prefix_sum(
        unnamed.select("day", "seq", "until", F.lit(1).alias("step")).unionByName(
            breaks.select("day", "seq", F.lit(NEVER).alias("until"), F.lit(RANKS).alias("step"))
        ),
        "step", "seq", ["day"], out="upto",
    ).where(F.col("step") == 1)
    placed = materialize(
        placed.select("day", "seq", "until", F.expr(f"upto div {RANKS}").alias("run"), (F.col("upto") % RANKS).alias("place"))
    )

    def events(frame: DataFrame, kind: str, seq: Column, **given: Column) -> DataFrame:
        fields = [given.get(name, F.lit(value)).cast(kind_).alias(name) for name, (value, kind_) in EVENT_FIELDS.items()]
        return frame.select(seq.cast("long").alias("seq"), F.lit(kind).alias("kind"), *fields)

    day, until = F.col("day"), F.col("until")
    at = {"number_day": F.col("number_day"), "number": F.col("number")}
    timeline = (
        events(sizes, "stored jobs", F.lit(-1), day=day, size=F.col("size"))
        .unionByName(events(numbers, "stored number", F.lit(-1), day=F.col("number_day"), **at))
        .unionByName(events(numbers.where(until < NEVER), "number freed", until, day=F.col("number_day"), **at))
        .unionByName(events(counted.where(until < NEVER), "stored job gone", until, day=day))
        .unionByName(
            events(own, "named", F.col("seq"), day=day, number_day=F.coalesce("number_day", F.lit(NO_DAY)), number=F.coalesce("number", F.lit(0)))
        )
        .unionByName(events(own.where(until < NEVER), "named gone", until, day=day, place=F.col("seq")))
        .unionByName(
            events(
                placed.groupBy("day", "run").agg(F.min("seq").alias("seq"), F.min("place").alias("place"), F.count(F.lit(1)).alias("size")),
                "run", F.col("seq"), day=day, run=F.col("run"), place=F.col("place"), size=F.col("size"),
            )
        )
        .unionByName(events(placed.where(until < NEVER), "unnamed gone", until, day=day, run=F.col("run"), place=F.col("place")))
    )
    groups = linked_days(own.where(F.col("number_day") != day).select("day", "number_day"))
    timeline = timeline.join(F.broadcast(groups), "day", "left").withColumn("grp", F.coalesce("grp", "day"))
    ship_by_value(__name__)
    verdicts = materialize(timeline.groupBy("grp").applyInPandas(number_days, VERDICTS))
    with_number = own.join(verdicts.where(F.col("seq").isNotNull()).select("seq"), "seq").select("seq", F.col("given").alias("jobID"))
    fitting = placed.join(sized_broadcast(verdicts.where(F.col("seq").isNull()).drop("seq")), ["day", "run"]).where(F.col("place") <= F.col("last"))
    return with_number.unionByName(
        fitting.select("seq", booking_number(F.date_from_unix_date("day"), F.col("before") + F.col("place")).alias("jobID"))
    )


def settle(creates: DataFrame, decide: Callable[[DataFrame], DataFrame], deletes: DataFrame, highest: DataFrame) -> DataFrame:
    """Accepted creates with their ids and ends: what ``decide`` returns, plus id and until.

    ``decide`` takes ``creates`` with a column ``until`` and returns the accepted ones, with their seq.  New ids follow
    ``highest`` (one row) in order of acceptance.
    """
    last = highest.first()[0]
    new_id = (F.col("target_id") > last) & (F.col("target_id") <= last + creates.count())
    late = materialize(deletes.where(new_id).select("target_id", F.col("seq").alias("gone")))
    nothing_late = late.isEmpty()
    ends = creates.sparkSession.createDataFrame([], "seq long, until long")
    while True:
        timed = creates.join(sized_broadcast(ends), "seq", "left").withColumn("until", F.coalesce("until", F.lit(NEVER)))
        accepted = materialize(decide(timed))
        accepted = next_ids(accepted, highest=highest)
        if nothing_late:
            return materialize(accepted.withColumn("until", F.lit(NEVER)))
        found = accepted.select("seq", "id").join(late, F.col("id") == F.col("target_id")).where(F.col("gone") > F.col("seq"))
        found = materialize(found.groupBy("seq").agg(F.min("gone").alias("until")))
        moved = found.unionByName(ends).groupBy("seq", "until").count().where(F.col("count") == 1)
        if moved.isEmpty():
            return materialize(accepted.join(sized_broadcast(found), "seq", "left").withColumn("until", F.coalesce("until", F.lit(NEVER))))
        ends = found
