"""Byte-pair encoding (BPE), token counting and token shard storage.

Token ids are stored in a ``binary`` column as little-endian uint32 values. Training data loaders can memory-map
this format, and Spark's ``length``, ``substring``, ``sha2`` and ``crc32`` operate on it directly.
"""
