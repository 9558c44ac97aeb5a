"""clickweave: clickstream analytics as Spark jobs.

Subpackages:

* ``sources``   reading landed tables, publishing and subscribing to keyed records.
* ``functions`` column expressions shared by the jobs (IPv4, hashes, versions).
* ``operators`` DataFrame-to-DataFrame transforms, one module per domain.
* ``streaming`` Structured Streaming jobs built from the same operators.
* ``plans``     ready-made jobs over a folder of landed tables.
"""

__version__ = "0.1.0"
