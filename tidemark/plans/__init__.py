"""The broker's pipelines built from the generic operators: feed layouts,
bronze and silver layers, the gold portfolio and its history, monitors and
reports, and the runnable jobs."""
