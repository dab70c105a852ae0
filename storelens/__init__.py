"""storelens: sales analytics for a digital music store, built on Spark DataFrames.

The package turns raw staging data (catalog, playlists, customers, staff,
invoices, invoice lines and a landing table of raw file lines and exchange-rate
responses) into a star-schema warehouse and the reports that run on it.

Layout:

* ``sources``   -- staging readers, file readers, table sinks, table profiling.
* ``functions`` -- reusable ``Column`` expressions (name cleaning, durations, seasons).
* ``operators`` -- reusable DataFrame operators (joins, aggregates, windows, top-k).
* ``plans``     -- the jobs: staging loads, warehouse build, reports, quality checks.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one entry point per job, taking ``(spark, staging_dir)``.
"""

__all__ = ["session", "schemas", "jobs"]
