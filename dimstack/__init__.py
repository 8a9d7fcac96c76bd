"""dimstack: warehouse data-modelling jobs on Spark DataFrames.

The library builds and queries the classic modelling patterns of an
analytics warehouse, each as a distributed Spark plan:

* cumulative dimensions that carry an entity's history as an array of structs,
* type 2 slowly changing dimensions (SCD2) built in one pass or incrementally,
* deduplicated fact tables with audits of their grain,
* a typed property graph of vertices and edges with JSON properties,
* per-user activity date lists and 32-bit activity masks,
* monthly metric arrays maintained by upsert, in batch or from a stream.

Layout:

``functions``  column expressions (tiers, clock text, event-time parsing, bit masks, JSON)
``operators``  generic ``DataFrame -> DataFrame`` operators, free of any domain names
``sources``    table readers with declared schemas, partitioned writers, run folders
``plans``      the concrete jobs over the basketball and web-log tables
``streaming``  Structured Streaming versions of the ingest and metric jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
