"""loupe: anomaly scoring and credit-data preparation on Apache Spark.

The package trains and applies isolation forests, cleans raw intake CSV
lines, profiles applicant tables, runs ordered per-account sequence
operators and rolls facts up the branch hierarchy.  Everything is expressed
with DataFrames and Spark SQL so that Catalyst plans the work; Python runs
inside tasks only where a vectorised (Arrow) batch function is the natural
fit, such as walking a broadcast forest.

Sub-packages:

* ``sources``   -- reading tables and raw intake lines
* ``functions`` -- column expressions (hash draws, CSV cells, leaf costs, dates)
* ``operators`` -- reusable DataFrame -> DataFrame operators
* ``plans``     -- named jobs over the standard tables, one per report
* ``streaming`` -- Structured Streaming jobs with restartable progress
"""

__version__ = "0.1.0"
