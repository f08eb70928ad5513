"""tidemark: a configuration-driven lakehouse toolkit on Spark.

Raw position messages, REST quote pages and client / postal-code extracts are
landed, appended to bronze tables with lineage, refined into keyed silver
tables (newest row per key, safe typing, rule-based quality gate with
quarantine, personal-data masking, keyed upserts), joined into a gold client
portfolio with point-in-time snapshots, and watched by freshness and flow-lag
monitors.  Every step is a DataFrame or Structured Streaming job.
"""

__version__ = "0.1.0"
