"""Readers and writers for tables, dumps, log archives, CSV downloads and exports."""
