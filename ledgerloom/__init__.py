"""ledgerloom: a Spark job library that turns raw plant transaction messages into a
clean, analytics-ready transaction fact table.

The building blocks are plain DataFrame functions:

* ``ledgerloom.functions`` - column expressions that clean, type and derive values.
* ``ledgerloom.operators`` - table-level operators (filters, deduplication, interval
  and as-of joins, skew-aware joins, the version-guarded upsert).
* ``ledgerloom.sources`` - reading inputs against declared schemas, staging tables
  and the versioned table store that publishes complete versions atomically.
* ``ledgerloom.plans`` - the dataflows built from them: dimension staging, message
  staging, enrichment, measures, the fact job, reports and diagnostics.
* ``ledgerloom.streaming`` - the same logic driven by Structured Streaming.
* ``ledgerloom.jobs`` - ready-to-run jobs taking ``(spark, source_dir)``.
"""

from ledgerloom.config import FactConfig

__all__ = ["FactConfig"]
