"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import numpy as np
import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    """Collect a (small) Spark result through Arrow."""
    return df.toPandas()


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        s = s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
        return s.astype("datetime64[us]")
    return s


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None, cols: list[str] | None = None,
                     ordered: bool = False, rtol: float = 1e-9) -> None:
    """Rows of ``got`` equal rows of ``want`` on ``cols``; doubles to ``rtol``, NaN equal to NaN.

    Without ``ordered``, both sides are sorted on ``keys`` (or on all columns)
    first; a key must not repeat unless ``keys`` is None.
    """
    cols = cols or list(want.columns)
    g = got[cols].copy()
    w = want[cols].copy()
    for c in cols:
        g[c] = _norm(g[c])
        w[c] = _norm(w[c])
    assert len(g) == len(w), f"row count {len(g)} != expected {len(w)}"
    if not ordered:
        by = keys or cols
        g = g.sort_values(by, kind="mergesort", na_position="last").reset_index(drop=True)
        w = w.sort_values(by, kind="mergesort", na_position="last").reset_index(drop=True)
        if keys:
            assert not g.duplicated(keys).any(), f"result repeats a key {keys}"
    else:
        g = g.reset_index(drop=True)
        w = w.reset_index(drop=True)
    for c in cols:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x = a.to_numpy(dtype="float64")
            y = b.to_numpy(dtype="float64")
            ok = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=rtol, atol=0.0)
            assert ok.all(), f"column {c} differs at {np.flatnonzero(~ok)[:5]}: {x[~ok][:5]} vs {y[~ok][:5]}"
        else:
            eq = (a.astype(object).where(a.notna(), None).tolist() == b.astype(object).where(b.notna(), None).tolist())
            if not eq:
                bad = [i for i, (p, q) in enumerate(zip(a.tolist(), b.tolist())) if not (p == q or (pd.isna(p) and pd.isna(q)))]
                assert not bad, f"column {c} differs at {bad[:5]}: {a.iloc[bad[:5]].tolist()} vs {b.iloc[bad[:5]].tolist()}"
