"""Taxi rides enriched with weather and scored with a linear fare model, on Spark.

The package decodes ride and weather records landed from message topics, keeps the
latest weather per city, joins every ride with the weather current at its time,
trains and tunes the fare model with MLlib, and scores rides in batch or with
Structured Streaming.

Layout:

- ``sources``   readers for topic envelopes, weather responses and the training table
- ``functions`` column expressions: field splitting, number checks, scoring, encoding
- ``operators`` DataFrame-to-DataFrame building blocks (decoders, as-of join, compaction)
- ``plans``     whole jobs over a folder of tables, one function per job
- ``streaming`` Structured Streaming jobs and sinks
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
