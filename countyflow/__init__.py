"""countyflow: Spark jobs for landing, cleaning and enriching county prevalence data.

The package turns landed web payloads (a paged JSON county API, a plain-text state
code listing and two HTML population tables) and a county measure message stream into
typed tables, enriches county records with their state, the state's population, a
peer region and the peer's population, and derives prevalence reports from them.

Every job is a plain function over DataFrames, so the same code serves batch runs and
Structured Streaming micro-batches.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors with their code, so workers need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "presets", "tables"]
