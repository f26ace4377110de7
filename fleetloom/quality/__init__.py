"""Data quality checks on extracted data, and reconciliations between feeds."""
