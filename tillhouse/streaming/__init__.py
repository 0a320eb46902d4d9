"""Structured Streaming jobs that update tables as files arrive.

Each `start_*` function takes streaming DataFrames and returns the running query. Each `stream_*`
function processes all available data in a source folder and returns the output table. All jobs
checkpoint to the lake and resume after a restart without losing or duplicating rows.
"""
