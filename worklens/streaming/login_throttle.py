"""The login throttle as a stream: attempts beyond the tenth in an address's fifteen-minute window.

The state of an address holds the attempts that a late one may still precede, and the window that was open before them.
When a late attempt moves the windows after it, those attempts are judged again, and the last judgement of each counts.
Attempts older than the watermark are settled and leave the state; an address without others leaves it altogether.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from worklens.operators.requests import THROTTLE_LIMIT, THROTTLE_WINDOW_MICROS, login_requests
from worklens.session import ship_by_value
from worklens.streaming.latest import last_judged, write_judged

ship_by_value(__name__)

JUDGED = "request_id long, ip string, window_start long, attempt_no int"
GROUPS = 2048
"""Addresses are handed to Python in so many groups, since each hand-over costs far more than judging an address."""
LATENESS = "4 days"
"""The log holds requests at most three days after they were received."""


def number_attempts(times: np.ndarray, start: int | None, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of each attempt's window and its number there; ``times`` are sorted, and ``count`` attempts of the window
    that opened at ``start`` came before them."""
    starts, numbers, at = np.zeros(len(times), np.int64), np.zeros(len(times), np.int64), 0
    while at < len(times):
        if at or start is None or times[at] >= start + THROTTLE_WINDOW_MICROS:
            start, count = times[at], 0
        stop = np.searchsorted(times, start + THROTTLE_WINDOW_MICROS)
        starts[at:stop], numbers[at:stop] = start, np.arange(count + 1, count + 1 + stop - at)
        at = stop
    return starts, numbers


def judge_address(known: tuple, new: np.ndarray, watermark: int) -> tuple[tuple, np.ndarray]:
    """The state of an address after new attempts (time, request), and the judgements that these change: request, window, number.

    The state is the window that was open before the kept attempts, its number of attempts until then, and those attempts.
    """
    start, count, kept = known
    new = np.unique(new[~np.isin(new[:, 1], kept[:, 1])], axis=0)
    # Rows are sorted by time, then request.
    attempts = np.unique(np.concatenate([kept, new]), axis=0)
    starts, numbers = number_attempts(attempts[:, 0], start, count)
    settled = np.searchsorted(attempts[:, 0], watermark)
    if settled:
        start, count = int(starts[settled - 1]), int(numbers[settled - 1])
    changed = attempts[:, 0] >= new[0, 0] if len(new) else np.zeros(len(attempts), bool)
    return (start, count, attempts[settled:]), np.column_stack([attempts[:, 1], starts, numbers])[changed]


def _judge_again(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Judge the addresses of one group, each by its own state."""
    if state.hasTimedOut:
        state.remove()
        return
    watermark = state.getCurrentWatermarkMs() * 1000
    known = json.loads(state.get[0]) if state.exists else {}
    new = pd.concat(list(frames)).sort_values("ip", kind="stable")
    attempts, ips = new[["t", "request_id"]].to_numpy(np.int64), new["ip"].to_numpy()
    edges, judged = [0, *(np.flatnonzero(ips[1:] != ips[:-1]) + 1), len(ips)], []
    for first, last in zip(edges, edges[1:]):
        start, count, kept = known.get(ips[first], (None, 0, []))
        (start, count, kept), changed = judge_address((start, count, np.array(kept, np.int64).reshape(-1, 2)), attempts[first:last], watermark)
        known[ips[first]] = start, count, kept.tolist()
        judged.append((ips[first], changed))
    # An address is done when its window is over and no late attempt can precede those it had.
    ends = {ip: (kept[-1][0] if kept else start) + THROTTLE_WINDOW_MICROS for ip, (start, _, kept) in known.items()}
    known = {ip: value for ip, value in known.items() if value[2] or ends[ip] > watermark}
    state.update((json.dumps(known),))
    state.setTimeoutTimestamp(max(watermark, *ends.values()) // 1000 + 1)
    rows = np.concatenate([changed for _, changed in judged])
    if len(rows):
        yield pd.DataFrame({"request_id": rows[:, 0], "ip": np.repeat([ip for ip, _ in judged], [len(changed) for _, changed in judged]),
                            "window_start": rows[:, 1], "attempt_no": rows[:, 2].astype(np.int32)})


def throttle_stream(spark: SparkSession, requests: DataFrame, output: str, checkpoint: str, lateness: str = LATENESS) -> DataFrame:
    """Judge the logins that the stream holds now and return the last judgement of each so far.

    The log is read in the order in which it was written; requests received more than ``lateness`` before the latest one
    are left out.  Copies of a request change nothing.  A later call with the same ``output`` and ``checkpoint`` goes on
    where this one stopped.
    """
    attempts = login_requests(requests).withWatermark("received_at", lateness).select(
        F.pmod(F.xxhash64("ip"), F.lit(GROUPS)).alias("address_group"), "ip", "received_at", F.unix_micros("received_at").alias("t"), "request_id")
    judged = attempts.groupBy("address_group").applyInPandasWithState(
        _judge_again, JUDGED, "addresses string", "update", GroupStateTimeout.EventTimeTimeout)
    write_judged(judged, output, checkpoint).awaitTermination()
    return last_judged(spark, output, JUDGED).select(
        "request_id", "ip", F.timestamp_micros("window_start").alias("window_start"), "attempt_no",
        (F.col("attempt_no") > THROTTLE_LIMIT).alias("throttled"))
