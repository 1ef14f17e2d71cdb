"""starload: build and maintain a star-schema warehouse on Spark.

The library turns daily extracts of an operational film-rental database into a
star schema whose dimensions keep Type 2 history (one row per version, with
inclusive ``valid_from``/``valid_to`` dates), a versioned film-actor bridge, an
append-only rental fact keyed by surrogate keys, and generated calendar and
clock dimensions. Every step is a DataFrame transformation; storage is plain
Parquet (and CSV for landing files).

Sub-packages:

* ``functions``  column expressions: hash keys, UTC day and minute parts, calendar labels
* ``sources``    reading snapshots and change feeds, CSV landing, table replacement
* ``operators``  history (SCD2) operators, flattening, pivots, fact lookups, checks
* ``plans``      dimension specs, the warehouse that loads days, and the named jobs
* ``streaming``  Structured Streaming ingestion of the rental feed and snapshots
"""

__version__ = "0.1.0"
