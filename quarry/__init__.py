"""quarry: Spark-native curation of versioned tabular extracts.

The library unifies extracts whose schemas drift, numbers every row with a
traceable id, profiles columns and time coverage, flags cohort outliers,
validates rows against declarative rules and quarantines rejects,
deduplicates deterministically, derives and pseudonymises business
identifiers, and commits each stage to a partitioned Parquet lake.

Subpackages:

* ``functions``  -- column expressions (patterns, padding, shapes, ordering keys)
* ``sources``    -- extract readers and the committed lake zones
* ``operators``  -- table-generic DataFrame operators
* ``plans``      -- the housing-resale curation preset and its named jobs
* ``streaming``  -- Structured Streaming jobs over the delivery feed
"""

__version__ = "0.1.0"
