"""Composite jobs.  Each job function takes a SparkSession and the folder holding the input tables
(one Parquet dataset per table) and returns a DataFrame; jobs that write put their outputs in a
fresh folder under the session's checkpoint root unless given an output folder."""
