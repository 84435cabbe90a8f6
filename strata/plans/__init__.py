"""Whole jobs: import, load, delete, export, the audit log and the root job that chains them."""
