"""Structured Streaming jobs that keep published tables up to date.

Movements can arrive weeks late and must still be counted, so no job sets a watermark. Each
`start_*` function takes any streaming DataFrame and a store, and resumes where it last stopped.
Each `stream_*` function replays a stored table through such a job and returns the final table.
"""
