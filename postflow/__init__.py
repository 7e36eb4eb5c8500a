"""Spark-native processing of social-media status streams.

The package turns landed status JSON into topic messages (ingest), topic
messages into cleaned, tokenised lake rows (clean), and documents into
search-index bulk actions (index), in batch or with Structured Streaming.
It also summarises delivery reports, offsets and consumer positions of the
message topic and reports data quality of every stage.

Modules are organised by role:

* ``functions`` - ``Column -> Column`` expressions (text, dates, JSON, keywords)
* ``operators`` - ``DataFrame -> DataFrame`` transforms and aggregates
* ``sources`` / ``sinks`` - readers and writers for files, topics and indexes
* ``streaming`` - checkpointed stream runners and start-position control
* ``plans`` - end-to-end jobs that read tables from a folder and return results
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
