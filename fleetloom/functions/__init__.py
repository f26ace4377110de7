"""Column expressions for parsing and derived fields, shared by batch and streaming jobs."""
