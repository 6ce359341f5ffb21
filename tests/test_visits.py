"""Visit plans against the best plan, found by augmenting paths in plain Python."""

import random
from decimal import Decimal
from pathlib import Path

import pytest

from leasebook import jobs
from leasebook.config import DEFAULT_MONTH_END
from leasebook.operators.visits import assign_visits
from leasebook.sources import Sources, latest_state
from leasebook.sources.storage import work_dir


def allowed_agents(rows):
    """Per contract, every agent linked to it or serving one of its districts."""
    serving = {}
    for _, agent, _, district in rows:
        if agent is not None and district is not None:
            serving.setdefault(district, set()).add(agent)
    allowed = {}
    for contract, agent, district, _ in rows:
        allowed.setdefault(contract, set()).update(serving.get(district, ()), {agent} - {None})
    return allowed


def best_total(values, allowed, limit):
    """Taking contracts by falling value, keeping each that still fits, is optimal."""
    visits, total = {}, 0

    def place(contract, seen):
        for agent in allowed.get(contract, set()) - seen:
            seen.add(agent)
            mine = visits.setdefault(agent, [])
            if len(mine) < limit:
                mine.append(contract)
                return True
            for n, other in enumerate(mine):
                if place(other, seen):
                    mine[n] = contract
                    return True
        return False

    for contract, value in sorted(values.items(), key=lambda item: -item[1]):
        total += value if place(contract, set()) else 0
    return total


def check(plan, values, allowed, limit, share):
    assert len({contract for contract, _ in plan}) == len(plan)
    agents = [agent for _, agent in plan]
    assert all(agents.count(agent) <= limit for agent in set(agents))
    assert all(agent in allowed[contract] for contract, agent in plan)
    assert sum(values[contract] for contract, _ in plan) >= share * best_total(values, allowed, limit)


@pytest.mark.parametrize("seed", range(2))
def test_crowded_districts(spark, seed):
    """Made-up contracts, more than the agents can visit.  Large steps keep the auction short."""
    pick = random.Random(seed)
    rows = [(f"c{i}", pick.choice(["a1", "a2", "a3", None]), pick.choice(["north", "south", "far", None]), None) for i in range(30)]
    rows += [("x", "a1", None, "north"), ("x", "a2", None, "north"), ("x", "a3", None, "south"), ("c1", None, "south", "far"), rows[0]]
    values = {f"c{i}": pick.choice([10, 25, 25, 90]) for i in range(30)}
    contracts = spark.createDataFrame(rows, "contract_number string, current_agent_id string, customer_district string, agent_district string")
    plan = assign_visits(spark.createDataFrame(list(values.items()), "contract_number string, value long"), contracts, 4, step=0.25)
    check([tuple(r) for r in plan.collect()], values, allowed_agents(rows), 4, 1 / 1.26)


def test_many_rivals_for_few_agents_settle_in_a_few_turns(spark):
    """Made-up contracts of about equal value.  Some may also go to an agent of the other district."""
    rows = [(f"c{i}", f"a{i % 4}", "north" if i % 3 else "south", "north" if i % 4 < 3 else "south") for i in range(300)]
    values = {f"c{i}": 1000 + i for i in range(300)}
    contracts = spark.createDataFrame(rows, "contract_number string, current_agent_id string, customer_district string, agent_district string")
    before = set(Path(work_dir(spark, "visits").removeprefix("file:")).glob("run-*"))
    plan = assign_visits(spark.createDataFrame(list(values.items()), "contract_number string, value long"), contracts, 5)
    check([tuple(r) for r in plan.collect()], values, allowed_agents(rows), 5, 0.95)
    run, = set(Path(work_dir(spark, "visits").removeprefix("file:")).glob("run-*")) - before
    assert len(list(run.glob("turn-*"))) <= 6


def test_plan_of_the_month_covers_most_arrears(spark, sf_dir):
    plan = jobs.visit_plan(spark, sf_dir).collect()
    src = Sources(spark, sf_dir)
    behind = jobs.arrears_position(spark, sf_dir).where("owed_period > 0").select("contract_number", "owed_period")
    at_m = latest_state(src.snapshots, DEFAULT_MONTH_END).where("monthly_payment > 0").join(behind, "contract_number")
    values = {r.contract_number: r.owed_period * r.monthly_payment for r in at_m.collect()}
    rows = [tuple(r) for r in src.contracts.select("contract_number", "current_agent_id", "customer_district", "agent_district").collect()]
    assert plan and all(r.arrears_value == values[r.contract_number] for r in plan)
    check([(r.contract_number, r.current_agent_id) for r in plan], values, allowed_agents(rows), 10, Decimal("0.95"))
