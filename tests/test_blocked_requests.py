"""The day-split as-of join of requests to blocks against a brute-force search over all blocks."""

import os

import duckdb
import pytest

from humus.plans import gate as G


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r.id: (r.client_ip, r.blocked, r.reason) for r in G.blocked_requests(spark, folder).collect()}
    ips = {r.id: r.client_ip for r in G.resolve_clients(spark, folder).collect()}
    blocks = duckdb.sql(f"SELECT DISTINCT ip, reason, blocked_at, until FROM '{folder}/blocks.parquet'").fetchall()
    by_ip = {}
    for ip, reason, started, until in blocks:
        by_ip.setdefault(ip, []).append((started, until, reason))
    for rid, ts in duckdb.sql(f"SELECT id, ts FROM '{folder}/requests.parquet'").fetchall():
        ip = ips[rid]
        earlier = [b for b in by_ip.get(ip, []) if b[0] <= ts]
        if earlier:
            top = max((b[0], b[1]) for b in earlier)
            reason = min(b[2] for b in earlier if (b[0], b[1]) == top)
            expected = (ip, top[1] > ts, reason if top[1] > ts else None)
        else:
            expected = (ip, False, None)
        assert got[rid] == expected, rid
