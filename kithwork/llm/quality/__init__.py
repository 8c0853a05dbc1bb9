"""Document quality filtering using robust multivariate outlier detection. ``rules`` is the entry point."""
