"""Metrics and algorithms for the friendship graph."""
