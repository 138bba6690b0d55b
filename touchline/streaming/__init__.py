"""Structured Streaming jobs that incrementally update tables as files arrive in `<data_dir>/<table>.parquet`.

Rows may arrive arbitrarily late, and the final tables do not depend on arrival order, micro-batch boundaries or
restarts. Where a watermark bounds the streaming state, late rows are reconciled against the committed tables. All other
tables are read as static snapshots when the stream starts.
"""
