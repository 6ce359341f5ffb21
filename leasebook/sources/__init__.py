"""Reading the inputs and deriving clean per-date account state."""

from leasebook.sources.tables import Sources, read_input
from leasebook.sources.state import latest_state, distinct_transactions
from leasebook.sources.storage import work_dir, fresh_dir

__all__ = ["Sources", "read_input", "latest_state", "distinct_transactions", "work_dir", "fresh_dir"]
