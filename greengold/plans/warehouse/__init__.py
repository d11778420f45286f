"""Warehouse jobs for the typed table of current articles and its version history."""
