"""tripwire: Spark jobs for finding fraud in card payments, attacks on water-plant
sensors and botnets in network flow logs.

Modules are grouped by role:

* ``sources``   - typed readers and writers for the raw tables
* ``functions`` - column expressions (parsing, encoding, seeded randomness)
* ``operators`` - DataFrame -> DataFrame building blocks (windows, sketches, kNN, ...)
* ``plans``     - end-to-end jobs that read tables by path and return results
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
