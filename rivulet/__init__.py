"""rivulet: review, log and text analytics as Spark jobs.

The package turns a stream of JSON review messages into per-URL window
statistics and a partitioned archive, rolls the archive up by hour,
classifies JSON log lines by the service that wrote them, keeps a registry
of those services, splits logs into one folder per service, and counts words
in large text collections.

Layout:

* ``functions``  -- column expressions (strict JSON checks, tokenising, time labels)
* ``sources``    -- readers for tables, text files and message streams
* ``operators``  -- DataFrame -> DataFrame transformations shared by batch and streaming
* ``plans``      -- end-to-end batch jobs and queries over a folder of tables
* ``streaming``  -- Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
