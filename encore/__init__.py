"""encore: a Spark-native music-streaming warehouse.

Turns raw JSON activity logs and a song catalogue into typed staging tables and
a star schema (songplays, users, songs, artists, time), then answers questions
about listening with DataFrame and Spark SQL plans.

Subpackages:

* ``functions`` - column expressions (event times, calendar parts, checked casts)
* ``sources``   - readers for the project tables and for raw JSON folders
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``sinks``     - the warehouse: table specs, layout, guarded writes
* ``plans``     - one function per job or question, each (spark, data_dir) -> DataFrame
* ``streaming`` - Structured Streaming versions of the live jobs
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
