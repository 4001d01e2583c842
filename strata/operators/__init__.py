"""Snapshot selection, silver cleaning, panel features and audit tables."""
