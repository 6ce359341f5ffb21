"""Fixed schemas of the five inputs.  Reads never infer types."""

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DateType(), T.IntegerType(), T.LongType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTRACTS = _schema(
    ("contract_number", _S), ("current_tm", _S), ("current_agent_id", _S),
    ("first_name", _S), ("last_name", _S), ("customer_state", _S),
    ("customer_district", _S), ("agent_district", _S), ("tenure", _S),
    ("created_date", _D),
)

SNAPSHOTS = _schema(
    ("contract_number", _S), ("report_date", _D), ("client_number", _S),
    ("system_id", _S), ("created_date", _D), ("full_initial_payment", MONEY),
    ("monthly_payment", MONEY), ("upfront_days", _I), ("new_active_status", _S),
    ("tenure", _S), ("status", _S), ("ltoperiod", _I), ("paidperiod", _I),
    ("total_days_activated", _I), ("last_status_update", _TS),
    ("next_status_update", _TS), ("days_deficit", _I), ("lto_exit_date", _D),
    ("loaded_at", _TS),
)

PAYMENTS = _schema(
    ("transaction_id", _L), ("contract_number", _S), ("created_date", _D),
    ("report_date", _D), ("payment_date", _TS), ("amount", MONEY),
    ("payment_classification", _S), ("channel", _S), ("narration", _S),
    ("posted_at", _TS),
)

FORGIVEN = _schema(("contractNumber", _S), ("new_anniversary_date", _D))

GRACE = _schema(("contract_number", _S), ("paidperiod", _I), ("payment_date", _D))

GRACE_HISTORY = _schema(("contract_number", _S), ("month_end", _D), ("paidperiod", _I), ("payment_date", _D))

INPUTS = {
    "contracts": CONTRACTS,
    "snapshots": SNAPSHOTS,
    "payments": PAYMENTS,
    "forgiven": FORGIVEN,
    "grace": GRACE,
}
