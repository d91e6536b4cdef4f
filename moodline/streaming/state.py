"""Per-key state kept between micro-batches, for ``applyInPandasWithState``.

Each function receives the rows one key brought in one micro-batch (narrow
rows: the heavy columns are computed on the JVM side first), orders them,
compares them with the state carried from earlier batches and returns the
rows to emit. State is checkpointed by Spark with the query, so a restart
resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

def _frame(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(batches)
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


def changed_values(order: list[str], values: list[str], out: list[str]):
    """Keep rows whose ``values`` differ from the previous row of the key; state is the last row's values."""

    def step(key, batches, state):
        if state.hasTimedOut:
            return
        pdf = _frame(batches).sort_values(order, kind="stable").reset_index(drop=True)
        current = list(zip(*[pdf[c].tolist() for c in values]))
        previous = [tuple(state.get) if state.exists else None] + current[:-1]
        keep = [c != p for c, p in zip(current, previous)]
        state.update(current[-1])
        yield pdf.loc[keep, out]

    return step


def changed_candidates(out: list[str]):
    """Feed producer step per ``(symbol, feed)``: skip re-landed seqs, drop a value equal to the previous one.

    State is ``(last_seq, last_value)``. Rows arrive in ``seq`` order, so a row
    whose ``seq`` is not above the last one seen is a re-landed copy.
    """

    def step(key, batches, state):
        if state.hasTimedOut:
            return
        pdf = _frame(batches).sort_values("seq", kind="stable").drop_duplicates("seq").reset_index(drop=True)
        last_seq, last_value = state.get if state.exists else (None, None)
        if last_seq is not None:
            pdf = pdf[pdf["seq"] > last_seq].reset_index(drop=True)
        if pdf.empty:
            return
        values = pdf["value"].tolist()
        previous = [last_value] + values[:-1]
        keep = [v != p for v, p in zip(values, previous)]
        state.update((int(pdf["seq"].iloc[-1]), values[-1]))
        yield pdf.loc[keep, out]

    return step
