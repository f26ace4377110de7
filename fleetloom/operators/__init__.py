"""Reusable DataFrame operators that are resilient to data skew."""
