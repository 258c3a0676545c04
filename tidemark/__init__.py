"""tidemark: Spark-native analytics for keyed price-tick streams.

Ticks flow from landed API responses or a topic into a date-partitioned raw
lake, are deduplicated and graded by freshness, get per-asset indicators
(percent changes over row offsets, moving average, volatility), feed latest
snapshots and top-mover rankings, and are kept in serving tables with
idempotent inserts and upserts. Stream-health telemetry (lag, throughput,
container usage) is computed from progress records and scraped samples.

Layout:
  functions/  column expressions (time parsing, JSON typing, rounding, bands)
  sources/    table and stream readers, writers and table creation
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs over a table root, one function per report or job
  streaming/  Structured Streaming ingest jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
