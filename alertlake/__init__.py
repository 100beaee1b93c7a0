"""alertlake: Spark-native processing of geotagged incident feeds and their cache logs.

The package turns raw JSON feed responses into a validated, first-wins event
store, answers the event service's queries (by type, count, random sample,
area), and reports on the request and put logs of a size-budgeted cache.

Layout:

* ``sources``   declared schemas, table readers and landing-area stream readers
* ``functions`` column expressions (JSON members, geodesy, hashing, text, time)
* ``operators`` DataFrame -> DataFrame building blocks, grouped by subject
* ``plans``     runnable jobs that read a table root, compose operators and
                write sinks; every job takes the root folder as an argument
* ``streaming`` Structured Streaming jobs over a landing area
"""

__version__ = "0.1.0"
