import math
import os

import duckdb


def register_tables(con, folder):
    for name in ("readings", "payloads", "raw_samples", "baselines", "clean_air", "requests", "blocks",
                 "ip_rules", "audit_lines"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def duck_rows(folder, sql):
    con = duckdb.connect()
    register_tables(con, folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def same_value(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_rows, ref_rows, key, tol=1e-9):
    """Both sides have the same keys and, per key, equal values (doubles within a relative tolerance)."""
    left = {tuple(r[k] for k in key): r for r in spark_rows}
    right = {tuple(r[k] for k in key): r for r in ref_rows}
    assert len(left) == len(spark_rows), "duplicate keys in result"
    assert set(left) == set(right), f"key sets differ: {len(set(left) ^ set(right))} keys"
    for k, r in left.items():
        ref = right[k]
        for col, v in ref.items():
            assert same_value(r[col], v, tol), (k, col, r[col], v)
