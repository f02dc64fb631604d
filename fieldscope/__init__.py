"""fieldscope: a PySpark column profiler for large tables.

Frequencies and percentages of categorical columns, count, mean, standard
deviation, minimum and maximum of numeric ones, type inference for text, and
the sources, sinks, jobs and incremental or streaming forms around them, all
as Spark DataFrame plans.
"""

__version__ = "0.1.0"
