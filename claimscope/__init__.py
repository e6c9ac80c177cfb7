"""Claims portfolio reporting and fraud risk scoring on Apache Spark.

The package is organised by role:

* ``sources``   -- table schemas, readers, the CSV intake parser and writers.
* ``functions`` -- reusable column expressions (risk bands, exact money sums, dates).
* ``operators`` -- ``DataFrame -> DataFrame`` reports and preparation steps.
* ``models``    -- the isolation forest, the fraud classifier and their metrics.
* ``plans``     -- runnable jobs that read the tables from a folder and return results.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.3.0"
