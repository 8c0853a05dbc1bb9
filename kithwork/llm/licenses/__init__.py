"""Detect SPDX tags and license notices in documents and classify the permitted usage. ``scan`` is the entry point."""
