"""Entity resolution and master data management on Apache Spark.

Kinfold turns dirty customer, company, product and supplier records into one trusted ("golden")
record per real-world entity.

- `kinfold.functions`: column expressions (standardization, dates, similarity measures).
- `kinfold.operators`: DataFrame transformations (validate, block, match, cluster, merge).
- `kinfold.sources`: readers, writers and the bronze, silver and gold tables.
- `kinfold.plans`: pipelines that compose the operators and persist state in those tables.
- `kinfold.streaming`: streaming ingestion, matching and publishing.
- `kinfold.jobs`: built-in jobs that run on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run inside tasks by value, so this package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
