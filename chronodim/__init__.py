"""chronodim: keep customer-style dimension tables current and versioned on Spark.

The library loads landing CSV files, merges staged batches into keyed dimension
tables (Types 1, 3 and 4), derives row-level change feeds, maintains Type 2 and
Type 4 version histories, and attributes facts to the version that was valid
when they happened. Every operator is a DataFrame or Structured Streaming
transformation over configurable key and attribute columns.
"""

from chronodim.spec import CUSTOMER, DimensionSpec, OPEN_END

__all__ = ["CUSTOMER", "DimensionSpec", "OPEN_END"]


def _ship_by_value() -> None:
    # Functions handed to mapInPandas are pickled with their code, so executors
    # need no installed copy of this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
