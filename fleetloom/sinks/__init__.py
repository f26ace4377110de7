"""Output sinks for jobs: versioned tables, dated snapshots and the run ledger."""
