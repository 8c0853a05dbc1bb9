"""Exact top-k inner product search using vector-approximation files (VA-files). ``search`` is the entry point."""
