"""staffbook: payroll reports and data checks over employee and department data on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
parsers), ``operators`` (joins, aggregates, ordering, graph walks),
``plans`` (the reports, analytics, checks and stores), ``sinks`` (report
folders) and ``streaming`` (reports kept current as files arrive).
``runs`` has one function per query over a folder of Parquet tables.
"""

__version__ = "0.1.0"
