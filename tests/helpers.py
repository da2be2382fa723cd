"""Comparison of Spark results with expected rows."""

import os

import duckdb
import numpy as np
import pandas as pd


TABLES = ["sample_meta", "profile_counts", "taxon_tree", "panel_lines", "published_counts",
          "model_predictions", "result_files"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).astype("datetime64[ns, UTC]")
            out[c] = s.astype("int64")
        elif s.dtype == object:
            out[c] = s.map(lambda v: v if not isinstance(v, (list, np.ndarray)) else tuple(v))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys, digits: int = 6):
    """Equal as multisets of rows after sorting by ``keys``; doubles to ``digits``."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns),
                                                                 list(expected.columns))
    expected = expected[list(actual.columns)]
    a = _normalise(actual).sort_values(keys, na_position="first").reset_index(drop=True)
    b = _normalise(expected).sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=0, atol=10 ** -digits, equal_nan=True) | (
                np.isinf(xv) & np.isinf(yv) & (np.sign(xv) == np.sign(yv)))
            assert ok.all(), f"column {c}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                       else str(v))
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                       else str(v))
            bad = [(p, q) for p, q in zip(xs, ys) if p != q]
            assert not bad, f"column {c}: {bad[:5]}"
