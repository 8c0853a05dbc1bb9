"""K-means on 2-D points."""
