"""slabflow: Spark jobs for ingesting a stone-slab product catalog.

Listing pages become typed, de-duplicated and classified catalog rows; product photos
are decoded for their dominant colour and published to object storage; the catalog is
split into keyed tables and merged into stored tables, CSV hand-over files or a
relational database. See ``slabflow.plans`` for one job per task.
"""

__version__ = "0.1.0"
