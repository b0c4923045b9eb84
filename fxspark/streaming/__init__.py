"""Structured Streaming jobs that match the batch results regardless of arrival order or restarts.

No job sets a watermark: any fetch may replay or correct any historical date, so late data must
not be dropped. Each job processes the available input and then stops, which suits a daily schedule.
"""
