"""Structured Streaming runners: bronze appends and silver refinement, both as
checkpointed ``foreachBatch`` queries whose writes are keyed by batch id."""
