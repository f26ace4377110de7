"""Dashboard tables that join the staged feeds."""
