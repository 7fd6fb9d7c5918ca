"""feedforge: Spark jobs that turn inconsistent operational feeds into trustworthy tables.

Sub-packages:

* ``functions`` - Column -> Column normalisers (contacts, statuses, times, keys, casts, JSON).
* ``operators`` - DataFrame -> DataFrame building blocks (type contracts, identity
  resolution, survivorship, upserts, quality rules, sketches, learners).
* ``sources``   - readers with declared schemas, CSV and drifted-Parquet ingest, versioned sinks.
* ``plans``     - the user, service, billing and transaction jobs and their reports.
* ``streaming`` - Structured Streaming loads and monitors over arriving feed files.
"""

__version__ = "0.1.0"
