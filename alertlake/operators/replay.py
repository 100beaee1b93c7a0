"""Hit rates that FIFO and LFU caches of a given size would have reached.

What a cache holds depends on every request before, so each run's requests are
replayed in order.  Runs are short and independent; Spark spreads them.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.operators.cache import FIFO, LFU, usable_bytes


def count_hits(keys: list[str | None], sizes: list[int | None], room: int, policy: str) -> int:
    """Hits of one request sequence in a cache of ``room`` bytes that starts empty.

    The next key to leave is the one that entered first (FIFO), or the one with the
    fewest uses and, among those, the earliest last use (LFU).
    """
    held: dict[str, tuple[int, int, int]] = {}  # uses, time of the last change, size
    leaving: list[tuple[int, int, str]] = []  # may hold outdated entries
    hits = used = 0
    for now, (key, size) in enumerate(zip(keys, sizes)):
        if key is None:
            continue
        if key in held:
            hits += 1
            if policy == FIFO:
                continue
            uses = held[key][0] + 1
        elif size is None or size > room:
            continue
        else:
            uses, used = 1, used + size
            while used > room:
                old_uses, since, old = heapq.heappop(leaving)
                if old in held and held[old][:2] == (old_uses, since):
                    used -= held.pop(old)[2]
        held[key] = (uses, now, held[key][2] if key in held else size)
        heapq.heappush(leaving, (uses, now, key))
    return hits


def replay_policies(reqs: DataFrame, entries: DataFrame, budgets: DataFrame) -> DataFrame:
    """Requests and hits per workload, policy and usable size of the budgets table."""
    rooms = [r[0] for r in budgets.select(usable_bytes()).distinct().collect()]  # a row per budget

    def replay(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("request_id")
        keys = [k if isinstance(k, str) else None for k in run["item_key"]]
        sizes = [None if pd.isna(s) else int(s) for s in run["size_bytes"]]
        return pd.DataFrame([(run["workload"].iloc[0], policy, room, len(run),
                              count_hits(keys, sizes, room, policy))
                             for policy in (FIFO, LFU) for room in rooms],
                            columns=["workload", "policy", "usable_bytes", "requests", "hits"])

    sized = reqs.join(entries.select("workload", "item_key", "size_bytes"),
                      ["workload", "item_key"], "left")
    runs = (sized.select("run_id", "workload", "request_id", "item_key", "size_bytes")
            .groupBy("run_id", "workload").applyInPandas(replay, (
                "workload string, policy string, usable_bytes bigint, requests bigint, hits bigint")))
    return (runs.groupBy("workload", "policy", "usable_bytes")
            .agg(F.sum("requests").alias("requests"), F.sum("hits").alias("hits"))
            .withColumn("hit_pct", 100.0 * F.col("hits") / F.col("requests")))
