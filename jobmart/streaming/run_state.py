"""Per-run state of the streaming stale-run stop.

This module only needs pandas, so Spark can ship it to Python workers by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

FEED_ORDER = ["page_offset", "page_id", "position"]


def stop_after(limit: int) -> Callable[[tuple, Iterator[pd.DataFrame], object], Iterator[pd.DataFrame]]:
    """Let the fresh records of a run pass until ``limit`` stale ones have followed each other.

    The state is the number of stale records since the last fresh one; at the limit the run has stopped.
    """
    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        records = pd.concat(list(batches)).sort_values(FEED_ORDER)
        count = state.get[0] if state.exists else 0
        if count >= limit:
            return
        stale = records["stale"].to_numpy(bool)
        kept = 0
        for kept, is_stale in enumerate(stale, 1):
            count = count + 1 if is_stale else 0
            if count == limit:
                break
        state.update((int(count),))
        yield records[:kept][~stale[:kept]].drop(columns="stale")
    return run
