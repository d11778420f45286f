"""Snapshots and change files for subscribers."""
