"""Fuzzy customer matches and the dashboard against plain Python versions."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from leasebook import jobs
from leasebook.operators.lookalikes import customer_lookalikes, near_names
from leasebook.plans.summaries import ageing_dashboard
from leasebook.sources import Sources


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(contracts, snapshots):
    names, lost, clients = defaultdict(set), set(), defaultdict(set)
    for number, client, status in snapshots:
        if client is not None:
            clients[number].add(client)
            if (status or "").strip().lower() == "repossessed":
                lost.add(client)
    for number, first, last, district in contracts:
        if None not in (first, last, district):
            for client in clients[number]:
                names[district, " ".join(f"{first} {last}".lower().split())].add(client)
    best = defaultdict(lambda: (9, ""))
    for (place, a), some in names.items():
        for (other_place, b), others in names.items():
            if place == other_place and abs(len(a) - len(b)) <= 2 and (n := edits(a, b)) <= 2:
                for client, other in itertools.product(some, others):
                    if client != other:
                        best[client] = min(best[client], (n, other))
    return Counter((client, other, n, other in lost) for client, (n, other) in best.items())


def test_lookalikes_equal_comparing_all_names(spark):
    rng = random.Random(3)
    contracts, snapshots = [], []
    stems = [("Ana", "Bé"), ("Zoë  Maria", "Okonkwo-Smith"), ("x" * 20, "y" * 18), ("Li", ""), ("A", "B")]  # invented names
    for i in range(160):
        first, last = stems[i % len(stems)]
        text = list(f"{first}|{last}")
        for _ in range(rng.choice([0, 1, 2, 3])):
            at = rng.randrange(len(text))
            if text[at] != "|":
                text[at] = rng.choice(["", text[at] * 2, "q", text[at].upper()])
        first, last = "".join(text).split("|")
        contracts.append((f"c{i}", rng.choice([first, f" {first}"]), last, rng.choice(["north", "south", "North"])))
        snapshots.append((f"c{i}", f"k{i * 7 % 90:02}", rng.choice(["ENABLED", " Repossessed", None])))
    contracts += [("c1", None, "x", "north"), ("c2", "Ana", "Bé", None), ("none", "Ana", "Bé", "north")]
    snapshots += [("c5", None, "ENABLED"), ("c6", "k99", "ENABLED")]
    found = customer_lookalikes(
        spark.createDataFrame(contracts, "contract_number string, first_name string, last_name string, customer_district string"),
        spark.createDataFrame(snapshots, "contract_number string, client_number string, status string"))
    want = closest(contracts, snapshots)
    assert Counter(map(tuple, found.collect())) == want and {n for _, _, n, _ in want} == {0, 1, 2}


def test_keys_of_names_are_never_broadcast(spark):
    """A name has hundreds of keys, and few names look small enough to broadcast."""
    names = spark.createDataFrame([("north", "ana bé"), ("north", "ana be"), ("north", "x" * 45)], "customer_district string, name string")
    assert "BroadcastHashJoin" not in near_names(names)._jdf.queryExecution().executedPlan().toString()


def test_lookalikes_in_the_sample(spark, small_dir):
    src = Sources(spark, small_dir)
    contracts = src.contracts.select("contract_number", "first_name", "last_name", "customer_district").distinct().collect()
    snapshots = src.snapshots.select("contract_number", "client_number", "status").distinct().collect()
    assert Counter(map(tuple, jobs.customer_lookalikes(spark, small_dir).collect())) == closest(contracts, snapshots)


def test_dashboard_counts_contracts_once_per_group(spark):
    rng = random.Random(4)
    buckets = ["Ontime", "1-5days Delay", "> 5days Delay Paid", "> 5days Delay Unpaid", "Revised Anniversary", None]
    days = [dt.date(2024, 12, 5), dt.date(2025, 1, 5), dt.date(2025, 3, 5)]
    rows = [(rng.choice(days), f"c{rng.randrange(40)}", rng.choice(["s", "t", None]), rng.choice(["d", "e", None]), rng.choice(buckets),
             rng.choice(["Owner", "LTO"]), rng.choice([None, rng.randrange(100)])) for _ in range(300)]
    groups = defaultdict(list)
    for row in rows:
        for level, state, district in (("portfolio", None, None), ("state", row[2], None), ("district", row[2], row[3])):
            groups[row[0], level, state, district].append(row)
    share, want = {}, Counter()
    for key in sorted(groups, key=lambda key: key[0]):
        some = groups[key]
        n = [len({r[1] for r in some}), *(len({r[1] for r in some if r[4] == bucket}) for bucket in buckets[:4]), len({r[1] for r in some if r[5] == "Owner"})]
        share[key] = n[4] / n[0]
        before = share.get((dt.date(2024, 12, 5), *key[1:])) if key[0] == dt.date(2025, 1, 5) else None
        want[(*key, *n, sum(r[6] or 0 for r in some), round(share[key], 9), None if before is None else round(share[key] - before, 9))] += 1
    history = spark.createDataFrame(rows, """report_reference_date date, contract_number string, customer_state string, customer_district string,
        final_collection_status string, own_status string, total_incentive_collection int""")
    got = Counter((*r[:11], round(r[11], 9), None if r[12] is None else round(r[12], 9)) for r in ageing_dashboard(history).collect())
    assert got == want


def test_dashboard_covers_the_history(spark, small_dir):
    table = jobs.ageing_dashboard(spark, small_dir)
    report = jobs.ageing_report(spark, small_dir)
    row = table.where((F.col("report_reference_date") == F.lit(dt.date(2025, 4, 5))) & (F.col("level") == "portfolio")).first()
    assert row["contracts"] == report.select("contract_number").distinct().count()
    assert table.select("report_reference_date").distinct().count() > 10
