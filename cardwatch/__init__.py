"""cardwatch: payment-card screening, scoring and fraud detection on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions that run the
same way on batch tables and on Structured Streaming inputs:

* ``sources``    - declared schemas, table readers, message decoding, lookups
* ``functions``  - column expressions (masking, money, time, scoring, geo, text)
* ``operators``  - enrichment, detectors, reports, search, metrics, storage
* ``plans``      - whole jobs composed from operators, keyed by table folder
* ``streaming``  - streaming sources, stateful detectors and sinks
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
