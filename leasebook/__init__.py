"""Lease-to-own portfolio analytics on Spark.

Monthly repayment, incentive and ageing reporting for contracts sold on
30-day instalments, plus portfolio, audit, sketch and streaming jobs over the
same account snapshots, contract master and payment ledger.
"""

from leasebook.config import Calendar, DEFAULT_MONTH_END

__all__ = ["Calendar", "DEFAULT_MONTH_END"]
