"""Approximate reports checked against brute force within their stated error."""

import math

import pandas as pd

from propline.operators.hierarchy import hierarchy_roots
from propline.plans import monitoring as M
from propline.plans import quality as Q
from propline.plans import reports as RP
from tests.oracle import duck


def rank_ok(values, got, q):
    """``got`` is a value of the group whose ascending rank lies within
    max(1, 0.01 n) positions of q * n."""
    vals = sorted(values)
    n = len(vals)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
    return any(abs(r - q * n) <= tol for r in ranks)


def test_job_duration_percentiles(spark, sf001):
    got = M.job_duration_percentiles(spark, sf001).toPandas()
    truth = duck(sf001).sql(
        "SELECT job_id, (run_duration // 10000) * 3600 + (run_duration // 100 % 100) * 60"
        " + run_duration % 100 AS s FROM agent_history WHERE step_id = 0").df()
    groups = truth.groupby("job_id")["s"].apply(list).to_dict()
    assert set(got.job_id) == set(groups)
    for r in got.itertuples():
        assert r.n_runs == len(groups[r.job_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(groups[r.job_id], v, q), (r.job_id, q, v)


def test_wo_cycle_time_percentiles(spark, odd):
    got = RP.wo_cycle_time_percentiles(spark, odd).toPandas()
    truth = duck(odd).sql(
        "SELECT CompanyId, upper(rtrim(WoType)) AS t,"
        " (epoch_us(DateWorkCompleted) - epoch_us(DateCreated)) / 3.6e9 AS h FROM work_orders"
        " WHERE DateWorkCompleted IS NOT NULL AND DateWorkCompleted <> TIMESTAMP '1900-01-01'").df()
    groups = truth.groupby(["CompanyId", "t"])["h"].apply(list).to_dict()
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.CompanyId, r.wo_type)]
        assert r.n_orders == len(vals)
        assert rank_ok(vals, r.p50, 0.5) and rank_ok(vals, r.p90, 0.9)


def test_column_profile_approx(spark, odd):
    got = Q.column_profile_approx(spark, odd).toPandas()
    con = duck(odd)
    for table in ("work_orders", "wo_history"):
        df = con.sql(f"SELECT * FROM {table}").df()
        plain = [c for c in df.columns if df[c].map(lambda v: isinstance(v, (dict, list))).sum() == 0
                 and not str(df[c].dtype).startswith("object") or df[c].map(type).isin([str]).any()
                 or df[c].isna().all()]
        rows = got[got.table_name == table].set_index("column_name")
        for c in rows.index:
            s = df[c]
            assert rows.loc[c, "rows"] == len(s)
            assert rows.loc[c, "nulls"] == s.isna().sum()
            true = s.dropna().nunique()
            est = rows.loc[c, "approx_distinct"]
            assert abs(est - true) <= max(1, 0.05 * true), (table, c, est, true)
        assert "Tasks" not in rows.index and "Equipment" not in rows.index
        assert "WorkOrderId" in rows.index


def test_frequent_work_orders(spark, sf001):
    got = Q.frequent_work_orders_approx(spark, sf001).toPandas()
    counts = duck(sf001).sql("SELECT WorkOrderId, count(*) AS c FROM wo_history GROUP BY 1").df()
    n = counts.c.sum()
    true = dict(zip(counts.WorkOrderId, counts.c))
    assert len(got) == 20 and list(got["rank"]) == list(range(1, 21))
    assert list(got.est_rows) == sorted(got.est_rows, reverse=True)
    for r in got.itertuples():
        assert abs(r.est_rows - true[r.WorkOrderId]) <= 0.001 * n
    hot = {k for k, v in true.items() if v > 0.01 * n}
    assert hot <= set(got.WorkOrderId)


def test_hierarchy_roots_on_built_rows(spark):
    # chain 5 -> 4 -> 3 -> 1 (root, parent NULL); 2 points to itself;
    # 6 -> 99 (unknown parent, so 6 is a root); cycle 7 -> 8 -> 9 -> 7 with tail 10 -> 9.
    rows = [(1, None), (2, 2), (3, 1), (4, 3), (5, 4), (6, 99), (7, 8), (8, 9), (9, 7), (10, 9)]
    df = spark.createDataFrame(rows, "TenantId bigint, TenantIdParent bigint")
    got = {r.TenantId: (r.root_id, r.depth, r.group_size)
           for r in hierarchy_roots(df, "TenantId", "TenantIdParent").collect()}
    assert got == {1: (1, 0, 4), 3: (1, 1, 4), 4: (1, 2, 4), 5: (1, 3, 4), 2: (2, 0, 1), 6: (6, 0, 1),
                   7: (7, 0, 4), 8: (7, 2, 4), 9: (7, 1, 4), 10: (7, 2, 4)}


def test_hierarchy_deep_chain(spark):
    n = 300
    rows = [(i, i - 1 if i > 0 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "TenantId bigint, TenantIdParent bigint")
    got = hierarchy_roots(df, "TenantId", "TenantIdParent").toPandas().set_index("TenantId")
    assert (got.root_id == 0).all() and (got.depth == got.index).all() and (got.group_size == n).all()
    assert math.isclose(got.depth.max(), n - 1)
    assert isinstance(got, pd.DataFrame)


def brute_roots(parents):
    """Walk each node's chain directly (small inputs only)."""
    ids = set(parents)
    nxt = {x: (p if p is not None and p != x and p in ids else x) for x, p in parents.items()}
    out = {}
    for x in parents:
        seen, cur, path = {}, x, []
        while cur not in seen:
            seen[cur] = len(path)
            path.append(cur)
            cur = nxt[cur]
        cycle = path[seen[cur]:]
        root = min(cycle)
        out[x] = (root, path.index(root))
    sizes = {}
    for r, _ in out.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {x: (r, d, sizes[r]) for x, (r, d) in out.items()}


def test_hierarchy_random_graphs(spark):
    import random
    rng = random.Random(7)
    for n in (1, 5, 17, 40):
        # Made-up parent pointers: nulls, self links, unknown parents and cycles.
        parents = {i: rng.choice([None, i, 999, *range(n)]) for i in range(n)}
        df = spark.createDataFrame(list(parents.items()), "TenantId bigint, TenantIdParent bigint")
        got = {r.TenantId: (r.root_id, r.depth, r.group_size)
               for r in hierarchy_roots(df, "TenantId", "TenantIdParent").collect()}
        assert got == brute_roots(parents), n
