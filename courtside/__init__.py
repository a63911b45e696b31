"""courtside: basketball shot analytics as Spark jobs.

Bucketed shot-count exports become one row per shot attempt, lookups add team
and player names, stored profile pages recover missing names, player-season
statistics are screened, projected and clustered, and a gradient-boosted
classifier predicts makes and misses.

Layout:

* ``sources``    declared schemas, table readers, CSV folders and writers
* ``functions``  column expressions: season parsing, bucket recoding, labels
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the jobs, one function per published query
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
