"""recordflow: batch jobs for text, logs and delimited records on Spark.

Subpackages:

* ``functions`` - column expressions: record splitting, parsers, hashes.
* ``sources`` - readers for tables, line files, whole files and containers.
* ``sinks`` - text, bucketed, compressed and packed writers.
* ``operators`` - DataFrame-to-DataFrame transforms (counts, joins, sorts,
  graph and file-store analyses).
* ``plans`` - complete jobs: read the tables, transform, write, return.
* ``streaming`` - the continuous versions of some jobs.
"""

__version__ = "0.1.0"
