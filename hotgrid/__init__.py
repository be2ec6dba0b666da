"""hotgrid: where do watch-list mentions concentrate on a map?

A Spark-native toolkit for geo-tagged text messages. It parses wire messages
``<x>, <y>, <text>``, flags those whose text contains a watch-list phrase,
bins them into the nearest cell of a map grid, keeps restart-safe counts per
cell in a serving table, and turns the counts into map markers. The same
DataFrame operators serve batch backfills and Structured Streaming jobs.

Subpackages:

* ``functions`` -- Column expressions (number parsing, grid lookup, phrase
  patterns, repeatable draws).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms.
* ``sources`` -- readers and writers for the topic, tables and serving table.
* ``streaming`` -- Structured Streaming jobs.
* ``plans`` -- named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
