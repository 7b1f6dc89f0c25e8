"""Order-insensitive frame comparison with a float tolerance."""

import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    got, want = normalise(got), normalise(want)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)

    def srt(d):
        d = d.copy()
        for c in cols:
            if d[c].dtype == object:
                d[c] = d[c].astype(str)
        return d.sort_values(cols, na_position="last").reset_index(drop=True)

    a, b = srt(got), srt(want)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = (np.isnan(xv) & np.isnan(yv)) | np.isclose(xv, yv, rtol=rtol, atol=atol)
            assert ok.all(), f"{c}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs, ys = x.astype(str).to_numpy(), y.astype(str).to_numpy()
            assert (xs == ys).all(), f"{c}: {xs[xs != ys][:5]} vs {ys[xs != ys][:5]}"
