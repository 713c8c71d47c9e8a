"""Rule-driven data processing on Spark DataFrames and streams.

``operators`` holds the rule engine, rule sets, reshaping, analytics and joins;
``functions`` the column functions for splitting text; ``sources`` the readers and
writers for tables, CSV, landed text files and merged single files; ``streaming`` the
line and topic streams, checkpointed sinks and stream jobs; ``plans`` the jobs, each a
function of ``(spark, root)`` returning a DataFrame. ``python -m rulefold`` runs a job.
"""
