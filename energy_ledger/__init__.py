"""Data-centre energy and carbon accounting on Spark.

The package turns power readings, server and VM inventories, CPU
utilisation, facility meters and emission factors into daily energy and
CO2e per server, VM and application. Every operator is a plain function
from DataFrames to a DataFrame, built from Spark column expressions, so a
whole backfill is one lazy plan that Catalyst optimises and Spark runs in
parallel.

Layout:

* ``sources``   -- fixed schemas, table loading, collector file formats.
* ``functions`` -- column functions (power factor, JSON field access).
* ``operators`` -- the calculation steps, one module per concern.
* ``plans``     -- whole jobs that read a folder of tables and return a result.
* ``streaming`` -- Structured Streaming versions of the collection jobs.
"""

__version__ = "0.1.0"
