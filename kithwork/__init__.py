"""Social-network reports and point clustering on Apache Spark.

``plans`` and ``streaming`` contain the runnable jobs. They read and write through ``sources`` and transform
data with ``operators`` (DataFrames in, DataFrames out), which build on the column expressions in ``functions``.
"""

__version__ = "0.1.0"
