"""Structured Streaming jobs that update tables incrementally as rows arrive.

Orders can arrive weeks late, so no job uses a watermark or drops late data. Each job can be stopped
or fail at any point, and resumes without losing or duplicating rows.
"""
