"""skyledger: airport-company reporting on Apache Spark.

The package turns raw, messy inputs about airport operators (daily movement
counters, monthly traffic sheets, share quotes, case counts, environment
indicator tables, stored web pages) into clean staged tables and reporting
tables.  Everything is expressed with the DataFrame API so Catalyst and
adaptive query execution choose the physical plan.

Layout:

* ``functions``  - column expressions (date parsing, number repair, text).
* ``operators``  - DataFrame-to-DataFrame building blocks (cleaning,
  profiling, reshaping, joins, defect injection, document extraction).
* ``sources``    - reading and writing tables, CSV files and JDBC tables.
* ``plans``      - the named queries and jobs composed from the operators.
* ``streaming``  - the movement feed as a Structured Streaming job.
"""

__version__ = "0.1.0"
