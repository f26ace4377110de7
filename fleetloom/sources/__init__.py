"""Readers for landed extract data: tables, paginated JSON responses and CSV exports."""
