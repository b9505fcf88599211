"""Building blocks shared by the jobs: de-duplicated lines, live assignments,
interval overlap joins, top-n and consecutive id assignment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import pay_multiplier
from ..schema import LIVE_ASSIGNMENT_STATUS, PAY_TYPE

# Width of the date buckets of interval joins, in days.
INTERVAL_BUCKET_DAYS = 28
# Timesheets whose lines one task takes. A timesheet holds the lines of a month.
SHEETS_PER_TASK = 20_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Timesheet lines once per ``timesheet_line_id`` (repeats are exact copies)."""
    return lines.dropDuplicates(["timesheet_line_id"])


def tasks_for(timesheet: DataFrame) -> int:
    """How many tasks the lines of these timesheets need."""
    return -(-timesheet.count() // SHEETS_PER_TASK)


def dealt_by(df: DataFrame, timesheet: DataFrame, *keys: str) -> DataFrame:
    """Rows made from timesheet lines, dealt by ``keys`` to tasks whose number grows with the timesheets.

    Adaptive execution merges shuffled parts up to a packed size, and lines pack so
    well that millions of them would meet in one task. Up to one task per core,
    that can't happen, so ``df`` is left as it is.
    """
    tasks = tasks_for(timesheet)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def lines_with_timesheet(lines: DataFrame, timesheet: DataFrame,
                         columns: Sequence[str] | None = None, sheet_columns: Sequence[str] = ()) -> DataFrame:
    """Distinct lines whose timesheet exists, with the timesheet's ``employee_id``
    and ``sheet_columns``.

    The join and the de-duplication share one key prefix: lines are shuffled
    on ``timesheet_id`` for the join, and the de-duplication on
    ``(timesheet_id, timesheet_line_id)`` reuses that partitioning instead of
    shuffling the fact table again (repeated lines are exact copies, so they
    share a timesheet id).
    """
    if columns is not None:
        keep = list(dict.fromkeys(["timesheet_line_id", "timesheet_id", *columns]))
        lines = lines.select(*keep)
    if not lines.schema["timesheet_id"].metadata.get("bucketed"):
        lines = dealt_by(lines, timesheet, "timesheet_id")
    heads = timesheet.select("timesheet_id", "employee_id", *sheet_columns)
    joined = lines.join(heads, "timesheet_id", "inner")
    return joined.dropDuplicates(["timesheet_id", "timesheet_line_id"])


def with_weighted_hours(lines: DataFrame, name: str = "weighted_hours") -> DataFrame:
    """Keep pay types 1 to 4 and add hours x multiplier, exact (decimal(12,5))."""
    return (lines.filter(F.col("pay_type_id").isin(*PAY_TYPE))
            .withColumn(name, (F.col("hours") * pay_multiplier("pay_type_id")).cast("decimal(12,5)")))


def weighted_lines(lines: DataFrame, timesheet: DataFrame, columns: Sequence[str],
                   name: str = "weighted_hours") -> DataFrame:
    """Distinct lines with an existing timesheet and a pay type of 1 to 4, with
    their weighted hours and the timesheet's employee.

    The pay-type filter is applied to the raw lines, where it reaches the
    Parquet scan, before the shuffle that removes repeated deliveries
    (repeats are exact copies, so filtering first keeps the same lines).
    """
    kept = lines.filter(F.col("pay_type_id").isin(*PAY_TYPE))
    cols = list(dict.fromkeys([*columns, "hours", "pay_type_id"]))
    return with_weighted_hours(lines_with_timesheet(kept, timesheet, cols), name)


def lines_between(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines with ``first <= work_date <= last``.

    The date test reaches the Parquet scan as a pushed filter; on snapshots
    partitioned by ``work_month`` the matching month range is added, so
    whole month folders outside the window are never listed or opened.
    """
    out = lines.filter(F.col("work_date").between(F.lit(first), F.lit(last)))
    if "work_month" in lines.columns:
        out = out.filter(F.col("work_month").between(f"{first:%Y-%m}", f"{last:%Y-%m}"))
    return out


def month_start(c: str = "work_date") -> Column:
    """First day of the date's month: a cheap date key for monthly grouping,
    formatted as ``yyyy-MM`` only after the aggregation."""
    return F.trunc(F.col(c), "month")


def live_assignments(assignments: DataFrame) -> DataFrame:
    return assignments.filter(F.col("assignment_status_id").isin(*LIVE_ASSIGNMENT_STATUS))


def live_counts(assignments: DataFrame, name: str = "assigned_count") -> DataFrame:
    """Number of live assignment rows per order (rows, not people)."""
    return live_assignments(assignments).groupBy("order_id").agg(F.count(F.lit(1)).alias(name))


def top_n(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """Rows in ``order``; the first ``n`` of them unless ``n`` is None."""
    out = df.orderBy(*order)
    return out if n is None else out.limit(n)


def _bucket(c: Column, days: int) -> Column:
    return F.floor(F.unix_date(c) / F.lit(days)).cast("long")


def interval_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   left_start: str, left_end: str, right_start: str, right_end: str,
                   bucket_days: int = INTERVAL_BUCKET_DAYS) -> DataFrame:
    """All pairs of a left and a right row with equal ``keys`` whose closed
    intervals overlap (``l.start <= r.end and r.start <= l.end``).

    Instead of comparing every pair of rows of one key, each row is spread
    over the fixed-width date buckets its interval touches and rows meet only
    inside a shared bucket. A pair is kept only in the bucket of the later of
    the two starts, a day that lies in both intervals, so it is produced
    exactly once. Rows with an inverted interval are spread over the span
    between their two dates, which keeps the predicate exact for them too.
    The left and right columns must not share names except ``keys``.
    """
    def spread(df: DataFrame, s: str, e: str, b: str) -> DataFrame:
        lo, hi = F.least(F.col(s), F.col(e)), F.greatest(F.col(s), F.col(e))
        return df.filter(F.col(s).isNotNull() & F.col(e).isNotNull()).withColumn(
            b, F.explode(F.sequence(_bucket(lo, bucket_days), _bucket(hi, bucket_days))))

    lb, rb = "_bucket_l", "_bucket_r"
    lx = spread(left, left_start, left_end, lb)
    rx = spread(right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                               for c in right.columns]), right_start, right_end, rb)
    cond = F.col(lb) == F.col(rb)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_rk_{k}"))
    joined = lx.join(rx, cond, "inner")
    later = F.greatest(F.col(left_start), F.col(right_start))
    keep = ((F.col(left_start) <= F.col(right_end)) & (F.col(right_start) <= F.col(left_end))
            & (F.col(lb) == _bucket(later, bucket_days)))
    cols = list(keys) + [c for c in left.columns if c not in keys] + \
        [c for c in right.columns if c not in keys]
    return joined.filter(keep).select(*cols)


def join_hot(df: DataFrame, other: DataFrame, key: str, row_key: str, parts: int = 16) -> DataFrame:
    """Left join on ``key`` where a single value may hold a large share of ``df``.

    The rows of each value are dealt by ``row_key`` over ``parts`` parts, and
    ``other``, the small side, is repeated for each. It works in streams too,
    whose joins can't be split by adaptive execution.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(row_key), F.lit(parts)).cast("int"))
    return dealt.join(other.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), [key, "_part"], "left") \
        .drop("_part")


def assign_ids(df: DataFrame, order_by: Sequence[str], start_after: int,
               name: str = "new_id") -> DataFrame:
    """Give every row a consecutive id ``start_after + 1, + 2, ...`` in ``order_by`` order.

    The rows are range-partitioned on the order key, sorted within each
    partition and checkpointed, so the partitioning is fixed. A row's id is
    then the count of rows in earlier partitions plus its position in its own
    partition. Only one count per partition reaches the driver and comes back as
    a small table; the rows never do, and there is no window over the whole data set. ``order_by``
    must be unique for the result to be determined.
    """
    spark = df.sparkSession
    from ..sources.output import output_root
    output_root(spark)
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = sorted(tuple(r) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1))).collect())
    before = accumulate((n for _, n in counts), initial=start_after)
    offsets = spark.createDataFrame([(pid, first) for (pid, _), first in zip(counts, before)], "_pid int, _before long")
    within = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    # One small row per partition, so the table of offsets can always be broadcast.
    return ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_before") + within + 1) \
        .drop("_pid", "_pos", "_before")


def max_or(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of ``column`` (one scalar), or ``default`` on an empty table."""
    v = df.agg(F.max(column)).first()[0]
    return default if v is None else int(v)
