"""An archive of raw records that stores what a producer sent again only once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstream.schemas import RECORD_SCHEMA

# Shares of the payloads, whose times are kept together: a call into Python then
# serves many payloads, not one.  It is part of the stored state, so a running job can't change it.
SHARES = 1 << 12
SENT_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, sent bigint, timestampType int"


def first_deliveries(times: np.ndarray, last: int | None, delay: int) -> tuple[list[int], int | None]:
    """Places in the sorted ``times`` that lie more than ``delay`` after the one
    stored before them, ``last`` to begin with; and the last one stored."""
    stored, at = [], 0 if last is None else int(np.searchsorted(times, last + delay, "right"))
    while at < len(times):
        stored.append(at)
        last = int(times[at])
        at = int(np.searchsorted(times, last + delay, "right"))
    return stored, last


def store_once(delay: int, key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The records of one share of the payloads that aren't resends.  The state
    holds each payload's digest and the time of its last record stored."""
    now = state.getCurrentWatermarkMs()
    last = {bytes(digest): time for digest, time in zip(*state.get) if (time + delay) // 1000 >= now} if state.exists else {}
    values, parts = {}, []
    for some in batches if not state.hasTimedOut else ():
        # Records of equal digest hold the same payload, so one copy is enough.
        values |= dict(zip(some["digest"], some["value"]))
        parts.append(some.drop(columns="value"))
    kept = None
    if parts:
        rows = pd.concat(parts).sort_values(["digest", "sent", "partition", "offset"])
        digests, times = rows["digest"].to_numpy(), rows["sent"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], digests[1:] != digests[:-1])))
        places = []
        for begin, end in zip(starts, [*starts[1:], len(rows)]):
            digest = digests[begin]
            if values[digest]:
                stored, last[digest] = first_deliveries(times[begin:end], last.get(digest), delay)
                places += [begin + i for i in stored]
            else:
                places += range(begin, end)
        kept = rows.iloc[places]
    if last:
        state.update((list(last), list(last.values())))
        state.setTimeoutTimestamp(max((min(last.values()) + delay) // 1000, now) + 1)
    elif state.exists:
        state.remove()
    if kept is not None and len(kept):
        yield kept.assign(value=[values[d] for d in kept["digest"]])[["key", "value", "topic", "partition", "offset", "sent", "timestampType"]]


def without_resends(records: DataFrame, delay_hours: int = 24, lateness: str = "1 hour") -> DataFrame:
    """A stream's records without those whose topic and value bytes equal a
    record stored at most ``delay_hours`` earlier, by their timestamps.

    Null and empty payloads all stay.  Payloads are forgotten once the stream's
    time has passed them by the delay and ``lateness``.  No record is dropped for
    coming late: one dated before the last stored record of its payload counts
    as a resend of it, and one whose payload is forgotten is stored.
    """
    # Spark drops late rows of a column with a watermark.  Here that column is null in every record,
    # and a second row of each, filtered right away, moves the time on.
    time = F.coalesce("timestamp", F.timestamp_seconds(F.lit(0)))
    clocked = records.withColumn("clock", F.explode(F.array(F.lit(None).cast("timestamp"), time)))
    rows = clocked.withWatermark("clock", lateness).where("clock is null")
    # Payloads that show nothing to repeat have a digest each, so that no task gets them all.
    itself = F.concat_ws(":", F.lit("record"), "topic", "partition", "offset").cast("binary")
    of_topic = F.coalesce(F.sha2("topic", 256), F.lit("")).cast("binary")
    digest = F.unhex(F.sha2(F.when(F.octet_length("value") > 0, F.concat(of_topic, "value")).otherwise(itself), 256))
    sent = rows.select("key", "value", "topic", "partition", "offset", F.unix_micros("timestamp").alias("sent"), "timestampType", "clock", digest.alias("digest"))
    shared = sent.withColumn("share", F.pmod(F.xxhash64("digest"), F.lit(SHARES)))
    stored = shared.groupBy("share").applyInPandasWithState(
        partial(store_once, delay_hours * 3_600_000_000), SENT_SCHEMA, "digests array<binary>, stored array<bigint>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return stored.withColumn("timestamp", F.timestamp_micros("sent")).select(*RECORD_SCHEMA.fieldNames())
