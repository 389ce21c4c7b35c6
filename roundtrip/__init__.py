"""Round-trip trade analytics on Spark.

Turns brokerage order and account feeds into matched fills, round-trip trades
and performance reports for many accounts at once, in batch or with
Structured Streaming.

Subpackages:

* ``sources``   -- typed readers for the landed feeds and the stored tables.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks (flattening, trade
  matching, stop allocation, ledger, metrics, reports, data-quality checks).
* ``plans``     -- end-to-end jobs composed from the operators (batch loads,
  model builds, restatements).
* ``streaming`` -- Structured Streaming versions of the loads and reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
