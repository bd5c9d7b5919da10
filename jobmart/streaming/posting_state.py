"""Per-posting state of the live daily-postings count.

This module only needs pandas, so Spark can ship it to Python workers by
value together with the function that uses it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def _is_null(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v))


def _same_day(a, b) -> bool:
    if _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    return a == b


def track_current_day(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the current row's recency and day per posting; emit day moves.

    The current row is the one with the latest ingestion time, then the latest
    processing time. When it changes day, the old day gets -1 and the new day
    +1; rows that are not newer than the stored one change nothing.
    """
    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        top = pdf.sort_values(["_horario_ingestao", "data_processamento"], ascending=False).iloc[0]
        cand = (top["_horario_ingestao"], top["data_processamento"], top["dia"])
        if best is None or (cand[0], cand[1]) > (best[0], best[1]):
            best = cand
    if best is None:
        return
    old = state.get if state.exists else None
    if old is not None and (old[0], old[1]) >= (best[0], best[1]):
        return
    state.update((best[0], best[1], best[2]))
    if old is not None and _same_day(old[2], best[2]):
        return
    rows = []
    if old is not None and not _is_null(old[2]):
        rows.append((old[2], -1))
    if not _is_null(best[2]):
        rows.append((best[2], 1))
    if rows:
        yield pd.DataFrame(rows, columns=["dia", "delta"])
