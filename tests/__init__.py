"""Test suite for kithwork."""
