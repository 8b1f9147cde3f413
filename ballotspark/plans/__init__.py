"""Jobs: read the source tables from a folder, run operators, write sinks.

Each ``<name>(spark, source_dir)`` function returns the job's result as a
DataFrame without side effects; ``run_<name>`` functions also write the
result to its sink.
"""
