"""curbside: place street-address records on a map with Spark.

Normalize messy street names, house numbers and boroughs, link records to
address-point coordinates by exact and nearest-house matching, geocode
incrementally through a persistent cache, ingest ticket messages in batch or
as a stream, and report match quality.
"""
