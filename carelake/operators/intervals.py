"""Aggregations over events that are close in time, using sweep-line algorithms instead of range joins.

A range join emits a row per pair of events, which is quadratic for a hot key. A sweep sorts the events
and keeps a running count, so its cost is linear regardless of the number of pairs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from carelake.functions.keys import prepend_key_hash
from carelake.functions.numeric import is_true
from carelake.operators.joins import HOT_KEY_ROWS
from carelake.operators.ordered import (
    with_running_totals,
    time_block,
    with_block_length,
)


def count_subsequent_periods(
    periods: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    buckets: Mapping[str, int],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Count pairs of distinct periods with the same key where the second starts strictly after the first ends.

    ``buckets`` maps each bucket to its maximum gap in microseconds, in ascending order. Returns ``bucket`` and
    ``pairs`` for each non-empty bucket. A null key, start or end never matches.

    Each period end emits a probe at every bucket boundary, which reads how many of the key's periods have started
    by then. A bucket's pair count is the difference between the probe sums at its two boundaries.
    """
    boundaries = [0, *buckets.values()]
    start_micros = unix_micros(start_col)
    end_micros = unix_micros(end_col)

    def build_event(time: Column, probe: int, own_start: Column) -> Column:
        return struct(
            time.alias("time"),
            lit(probe).alias("probe"),
            own_start.cast("int").alias("own_start"),
        )

    probes = [
        build_event(
            end_micros + boundary, i, is_true(start_micros <= end_micros + boundary)
        )
        for i, boundary in enumerate(boundaries)
    ]
    events = (
        with_block_length(
            periods.filter(col(key).isNotNull()), key, start_col, hot_rows
        )
        .select("*", inline(array(build_event(start_micros, -1, lit(False)), *probes)))
        .filter(col("time").isNotNull())
        .withColumn("starts", (col("probe") < 0).cast("int"))
    )
    running_totals = with_running_totals(
        events, [key], ["time", "probe"], time_block("time"), ["starts"]
    )

    other_starts = (col("starts_so_far") - col("own_start")).cast("decimal(20, 0)")
    probe_sums = running_totals.agg(
        *(
            F.sum(when(col("probe") == n, other_starts)).alias(f"edge{n}")
            for n in range(len(boundaries))
        )
    )
    pair_counts = [
        struct(
            lit(bucket).alias("bucket"),
            (col(f"edge{n + 1}") - col(f"edge{n}")).cast("long").alias("pairs"),
        )
        for n, bucket in enumerate(buckets)
    ]
    return probe_sums.select(inline(array(*pair_counts))).filter(col("pairs") > 0)


def max_distinct_in_window(
    events: DataFrame, key: str, item_col: str, time_col: str, window_micros: int
) -> DataFrame:
    """Return each key's ``peak`` distinct item count over a sliding time window with inclusive bounds.

    Time is split into slots of the window length. Within a slot, an item is active until its last event from the
    previous slot expires, and again from its first event in the current slot. Each slot can therefore be swept
    independently, with at most three deltas per item, regardless of how many events the key has.
    """
    event_micros = unix_micros(time_col)
    slot = event_micros - pmod(event_micros, lit(window_micros))
    null_long = lit(None).cast("long")
    slot_entries = array(
        struct(
            slot.alias("slot"), event_micros.alias("seen"), null_long.alias("expired")
        ),
        struct(
            (slot + window_micros).alias("slot"),
            null_long.alias("seen"),
            (event_micros + window_micros + 1).alias("expired"),
        ),
    )
    item_activity = (
        events.dropna(subset=[key, time_col])
        .select(key, item_col, inline(when(col(item_col).isNotNull(), slot_entries)))
        .groupBy(key, "slot", item_col)
        .agg(F.min("seen").alias("seen"), F.max("expired").alias("expired"))
    )

    def build_delta(time: Column, delta: int) -> Column:
        return struct(time.alias("at"), lit(delta).alias("by"))

    has_gap = ~is_true(col("seen") <= col("expired"))
    deltas = array(
        build_delta(when(col("expired").isNotNull(), col("slot")), 1),
        build_delta(when(has_gap, col("expired")), -1),
        build_delta(when(has_gap, col("seen")), 1),
    )
    active_count = F.sum("by").over(
        Window.partitionBy(prepend_key_hash(key, "slot")).orderBy("at")
    )
    return (
        item_activity.select(key, "slot", inline(deltas))
        .filter(col("at").isNotNull())
        .select(key, active_count.alias("present"))
        .groupBy(key)
        .agg(F.max("present").alias("peak"))
    )
