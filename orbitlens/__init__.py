"""orbitlens: Spark-native analytics for small-body catalogues and close-approach feeds.

The package is organised by role:

* ``sources``   -- readers for the catalogue, the landed feed responses and the
  approach topic, plus the sinks (JDBC, folders, Kafka).
* ``functions`` -- column expressions (labels, JSON decoding, number parsing).
* ``operators`` -- DataFrame -> DataFrame transforms (reports, windows, profiles,
  data quality, feed flattening, topic decoding, splits).
* ``models``    -- MLlib classifiers, metrics and k-means clustering.
* ``plans``     -- the jobs: each reads its tables from a landing folder and
  returns the result DataFrame.
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
