"""Operators for preparing language-model training data: filtering, deduplication, tokenising, archives.

Every operator takes and returns DataFrames.  Texts are processed whole inside Spark tasks; what
reaches the driver is bounded by a documented parameter (model weights, sample sizes) and
intermediate tables are written below the session's checkpoint folder.
"""
