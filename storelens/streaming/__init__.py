"""Structured Streaming versions of the incremental jobs.

Each job reads files as they land in a folder, keeps its state in Spark's
checkpointed state store, and publishes its current result table once per
micro-batch as a new committed version (``VersionedTable``), so readers never
see a half-written table and a re-run batch rewrites the same version.
"""
