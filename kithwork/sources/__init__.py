"""Readers, writers and storage layouts for job results."""
