"""Sinks, triggers and checkpointed streaming queries, including fan-out of
one source to several sinks."""

from tillstream.streaming.queries import (
    ASAP,
    AVAILABLE_NOW,
    EVERY_MINUTE,
    Sink,
    await_any,
    fan_out,
    latest_changes,
    latest_snapshot,
    read_together,
    run_to_end,
    start,
    start_batches,
    start_snapshots,
    start_together,
    stop_all,
)

__all__ = [
    "ASAP",
    "AVAILABLE_NOW",
    "EVERY_MINUTE",
    "Sink",
    "await_any",
    "fan_out",
    "latest_changes",
    "latest_snapshot",
    "read_together",
    "run_to_end",
    "start",
    "start_batches",
    "start_snapshots",
    "start_together",
    "stop_all",
]
