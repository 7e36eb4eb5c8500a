"""DuckDB reference SQL for the stream jobs in ``postflow.plans.streams``.

Each stream, run to the end of its input, must hold exactly these rows.
"""

READ_STATUS_FEED = """SELECT seq, landed_at, file_name, raw FROM status_feed"""

APPEND_LAKE_TABLE = """SELECT seq, landed_at, file_name, raw, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date
FROM status_feed"""

STREAM_DRAIN = """SELECT partition, "offset", key, value FROM topic_log WHERE topic = 'tweets'"""

STREAM_CALLBACK = """SELECT partition, "offset", try(decode(value)) AS value FROM topic_log WHERE topic = 'tweets'"""
