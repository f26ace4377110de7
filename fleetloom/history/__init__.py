"""History tables and archives that are loaded incrementally from each pull."""
