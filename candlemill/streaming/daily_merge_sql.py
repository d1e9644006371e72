"""DuckDB reference query for ``stream_daily_merge`` after all input is processed; identical to the batch merge."""

from candlemill.plans.ingest_sql import MERGE_DAILY_FILES

STREAM_DAILY_MERGE = MERGE_DAILY_FILES
