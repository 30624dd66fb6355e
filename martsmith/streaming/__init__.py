"""Streaming jobs that update tables as new files arrive.

Records in these feeds can arrive months late and must not be dropped, so the jobs use no watermarks and state never
expires. Jobs that track every key therefore store their state on disk (see ``state``).
"""
