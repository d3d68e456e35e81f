"""kvartal: a Spark-native pipeline for daily apartment-listing snapshots.

Stages, each a plain ``DataFrame -> DataFrame`` function with I/O at the edges:

* ``operators.extraction``  fetched search pages -> listing cards -> raw snapshot
* ``operators.cleaning``    raw snapshot -> typed, validated, deduplicated silver
* ``operators.history``     silver stage -> type-2 (SCD2) price history
* ``operators.marts``       history -> district, station, daily and price-drop marts
* ``operators.quality``     profiles, gates and rule checks between the stages
* ``operators.model``       history -> features -> boosted-tree price-per-m2 model
* ``plans``                 one-day and backfill jobs that chain the stages
* ``streaming``             publication markers consumed as a stream
"""

__all__ = ["config", "schemas", "session"]
