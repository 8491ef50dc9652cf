"""roadcast: road-traffic speed analytics and next-minute congestion forecasting on Spark.

The library turns raw vehicle speed messages from roadside monitors into per-minute
speed buckets, builds lagged features from each target monitor's neighbours, fits one
speed-class model per target, and forecasts whether the road will be free or
congested in the next minute. Every step is a DataFrame -> DataFrame function, so the
same code serves batch jobs and Structured Streaming.

Package layout:

* ``functions``  column expressions (time floors, speed classes, JSON codecs, hashing)
* ``sources``    table readers and writers (bucket store, registry, keyed upserts)
* ``operators``  DataFrame operators (parsing, bucketing, features, scoring, reports)
* ``plans``      end-to-end jobs that take ``(spark, tables_dir)``
* ``streaming``  Structured Streaming ingest, alerts and forecasts
"""

__all__ = ["config"]
