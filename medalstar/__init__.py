"""medalstar: checked, layered batch tables on Spark.

The package turns raw batch feeds into report-ready tables:

* ``medalstar.functions``  – column expressions (money text, calendar days, label rules);
* ``medalstar.operators``  – DataFrame operators that know nothing about any domain
  (shaping, ordering, set operations, profiling, star-schema lookups, quality checks, graphs);
* ``medalstar.sources``    – files and named tables;
* ``medalstar.plans``      – the taxi-trip bronze, silver and gold build composed from them;
* ``medalstar.streaming``  – incremental versions of the bronze monitors and the daily KPIs.
"""

__version__ = "0.1.0"
