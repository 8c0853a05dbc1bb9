"""Render the visible content of HTML pages as plain text. ``extraction`` is the entry point."""
