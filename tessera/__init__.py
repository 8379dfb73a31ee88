"""tessera: Spark jobs for retail repair and reporting, event metrics, archival,
replication, file landing, object inventory and page-to-warehouse extraction.

Every operator is a ``DataFrame -> DataFrame`` function; I/O lives in
``tessera.sources`` and whole jobs in ``tessera.plans`` and ``tessera.streaming``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]

from pyspark import cloudpickle as _cloudpickle

import tessera as _self

# Python stages (page extraction) ship this package's code with each task,
# so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_self)
