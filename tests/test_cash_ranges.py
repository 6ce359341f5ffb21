"""Cash ranges against every possible draw of small districts."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from leasebook import jobs
from leasebook.config import Calendar
from leasebook.operators.cash_ranges import cash_range

M = dt.date(2025, 3, 31)
# Made-up districts and the cash that each of their contracts paid.
DISTRICTS = {"one contract": [70], "all alike": [25, 25, 25], "one payer": [0, 0, 0, 900], "mixed": [0, 10, 10, 35, 120, 4000],
             None: [5, 60], "taken back": [-40, 15, 15]}


@pytest.fixture(scope="module")
def ranges(spark):
    held, master, paid = [], [], []
    for district, amounts in DISTRICTS.items():
        for amount in amounts:
            contract = f"c{len(held)}"
            held.append((contract, M))
            master.append((contract, district))
            if amount:
                paid += [(len(paid), contract, M, " Repayment", Decimal(amount))] * 2
    held.append((held[0][0], M))
    out = cash_range(
        spark.createDataFrame(paid, "transaction_id long, contract_number string, report_date date, payment_classification string, amount decimal(18,2)"),
        spark.createDataFrame(held, "contract_number string, report_date date"),
        spark.createDataFrame(master, "contract_number string, customer_district string"), Calendar(M))
    return {row.customer_district: row for row in out.collect()}


@pytest.mark.parametrize("district", DISTRICTS)
def test_bounds_have_the_stated_chances(ranges, district):
    amounts, row = DISTRICTS[district], ranges[district]
    totals = [sum(draw) for draw in itertools.product(amounts, repeat=len(amounts))]
    chance = lambda test: sum(map(test, totals)) / len(totals)
    assert (row.contracts, row.cash) == (len(amounts), sum(amounts))
    assert chance(lambda x: x < row.low) <= 0.08 and chance(lambda x: x <= row.low) >= 0.02
    assert chance(lambda x: x > row.high) <= 0.08 and chance(lambda x: x >= row.high) >= 0.02


def test_reruns_agree_and_no_contract_means_no_row(spark, small_dir):
    first, again = (sorted(map(str, jobs.cash_range(spark, small_dir).collect())) for _ in range(2))
    assert first == again and first
    assert jobs.cash_range(spark, small_dir, dt.date(2001, 1, 31)).count() == 0
