"""Readers for raw log files, snapshot exports and the small lookup tables."""
