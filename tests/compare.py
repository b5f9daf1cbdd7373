"""Comparing a Spark result with rows from DuckDB, exactly, by key."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def rows_equal(spark_rows, duck_rows, columns, float_tol=1e-9):
    """Assert both row sets are equal as multisets; numbers compare by value."""

    def canon(row):
        out = []
        for v in row:
            if isinstance(v, float):
                out.append(("f", v))
            elif isinstance(v, (int, Decimal)) and not isinstance(v, bool):
                out.append(("n", Decimal(v).normalize() if v != 0 else Decimal(0)))
            elif v is None:
                out.append(("z", None))
            else:
                out.append(("o", v))
        return out

    def key(row):
        return tuple((t, str(v)) for t, v in row)

    a = sorted((canon(r) for r in spark_rows), key=key)
    b = sorted((canon(r) for r in duck_rows), key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for (ta, va), (tb, vb), col in zip(ra, rb, columns):
            if ta == "f" or tb == "f":
                assert va is not None and vb is not None and math.isclose(float(va), float(vb), rel_tol=float_tol, abs_tol=float_tol), (col, ra, rb)
            else:
                assert va == vb, f"column {col}: spark {va!r} vs sql {vb!r}\n spark row {ra}\n sql row {rb}"


def compare_with_sql(df, con, sql):
    """Run ``sql`` in DuckDB and compare with ``df`` on ``df``'s columns."""
    columns = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    idx = [duck_cols.index(c) for c in columns]
    duck_rows = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    rows_equal(spark_rows, duck_rows, columns)
