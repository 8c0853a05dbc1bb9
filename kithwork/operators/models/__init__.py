"""Models trained on access logs and the friend graph."""
