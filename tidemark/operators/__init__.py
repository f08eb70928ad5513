"""DataFrame operators: keyed dedup and merges, quality gate, masking policy,
progress, snapshot history and monitoring.  Each takes and returns DataFrames."""
