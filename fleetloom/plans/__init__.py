"""Orchestration of the steps for each job type, and of the full warehouse refresh."""
