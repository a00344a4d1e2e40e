"""mirrorline: change-data-capture replication on Spark.

Keeps analytical replicas in step with operational source tables: full
snapshot loads, change-log range reads, last-change-per-key reduction,
staging, merge of deletes/updates/inserts, catalog-driven type mapping,
control-table bookkeeping and Structured Streaming replication. Every
operator is a plain function over DataFrames so Catalyst plans the work.
"""

__version__ = "0.1.0"
