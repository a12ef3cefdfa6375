"""slotmill: multi-tenant game and web telemetry ETL on Spark DataFrames.

Raw tab-separated site lines and JSON store envelopes become event facts,
per-user profile deltas, a capped event-name catalog and a virtual-currency
ledger.  Every operator is a DataFrame -> DataFrame function so that batch
backfills, slot replays and Structured Streaming share one plan.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Python functions that run inside tasks (the ledger fold and the
# stateful wallet stream) are shipped to executors by value, so executors
# need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session", "tables"]
