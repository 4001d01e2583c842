"""Readers and writers: project tables, landed CSV lines, legacy envelopes and the bronze store."""
