"""Readers of the landed files and tables, and writers of snapshots and tables."""
