"""Exact metric-space similarity join of documents under Jaccard distance. ``join`` is the entry point."""
