"""Approximate and iterative jobs checked against exact answers."""

from collections import Counter, defaultdict

from leasebook import jobs
from tests.oracle import duck


def test_distinct_payers(spark, sf_dir):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_payers(spark, sf_dir).collect()}
    _, exact = duck("""
        WITH d AS (SELECT DISTINCT contract_number, customer_district FROM contracts)
        SELECT d.customer_district, p.report_date, count(DISTINCT p.contract_number)
        FROM payments p LEFT JOIN d ON p.contract_number = d.contract_number
        WHERE lower(trim(p.payment_classification)) IN ('repayment', 'check')
        GROUP BY 1, 2""", sf_dir)
    assert got == {(r[0], r[1]): r[2] for r in exact}


def test_deficit_quantiles_pick_values_near_the_rank(spark, sf_dir):
    _, rows = duck("""
        WITH st AS (SELECT * FROM snapshots WHERE report_date = DATE '2025-03-31'
                    QUALIFY row_number() OVER (PARTITION BY contract_number ORDER BY loaded_at DESC) = 1),
        k AS (SELECT contract_number, -days_deficit AS x FROM st WHERE lower(trim(tenure)) <> 'outright plan'
              AND lower(trim(status)) <> 'paidoff' AND days_deficit IS NOT NULL),
        d AS (SELECT DISTINCT contract_number, customer_district FROM contracts)
        SELECT d.customer_district, list(k.x ORDER BY k.x) FROM k LEFT JOIN d ON k.contract_number = d.contract_number
        GROUP BY 1""", sf_dir)
    values = {r[0]: r[1] for r in rows}
    import math
    for r in jobs.approx_deficit_quantiles(spark, sf_dir).collect():
        xs = values[r.customer_district]
        assert r.accounts == len(xs)
        slack = max(1, int(0.01 * len(xs)))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r, q)


def test_heavy_hitters_meet_the_bounds(spark, sf_dir):
    _, rows = duck("SELECT contract_number, count(DISTINCT transaction_id) FROM payments GROUP BY 1", sf_dir)
    exact = dict(rows)
    n = sum(exact.values())
    got = {r[0]: r[1] for r in jobs.heavy_hitter_contracts(spark, sf_dir).collect()}
    for k, cnt in exact.items():
        if cnt > 0.01 * n:
            assert k in got
        if cnt < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n
        assert abs(est - exact[k]) <= 0.1 * exact[k]


def test_audit_sample_laws(spark, sf_dir):
    a = jobs.payment_audit_sample(spark, sf_dir, seed=11).collect()
    b = jobs.payment_audit_sample(spark, sf_dir, seed=11).collect()
    assert sorted(r.transaction_id for r in a) == sorted(r.transaction_id for r in b)
    assert len({r.transaction_id for r in a}) == len(a)
    _, pop = duck("""SELECT channel, count(DISTINCT transaction_id) FROM payments
                     WHERE report_date = DATE '2025-03-31'
                       AND lower(trim(payment_classification)) IN ('repayment', 'check') GROUP BY 1""", sf_dir)
    per = Counter(r.channel for r in a)
    assert per == Counter({ch: min(100, n) for ch, n in pop})
    other = jobs.payment_audit_sample(spark, sf_dir, seed=12).collect()
    assert {r.transaction_id for r in other} != {r.transaction_id for r in a}


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for contract, kind, value in pairs:
        find(contract)
        if value is not None:
            by_value[(kind, value)].append(contract)
    for members in by_value.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return groups


def test_device_components_match_union_find(spark, small_dir):
    _, pairs = duck("""SELECT DISTINCT contract_number, 's', system_id FROM snapshots
                       UNION ALL SELECT DISTINCT contract_number, 'c', client_number FROM snapshots""", small_dir)
    groups = _union_find_components(pairs)
    values = defaultdict(set)
    for contract, kind, value in pairs:
        if value is not None:
            values[contract, kind].add(value)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            devices, clients = (len(set().union(*(values[m, kind] for m in members))) for kind in "sc")
            for m in members:
                want[m] = (min(members), len(members), devices, clients)
    got = {r.contract_number: (r.component, r.size, r.devices, r.clients) for r in jobs.device_reuse_components(spark, small_dir).collect()}
    assert got == want
