"""Spark jobs that build a warehouse and reports from the raw feeds of managed IT fleets."""

__version__ = "0.1.0"
