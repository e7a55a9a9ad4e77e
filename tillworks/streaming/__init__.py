"""Streaming jobs that update warehouse tables as files land.

No job drops late data or depends on micro-batch boundaries, arrival order or restarts. Each
resumes from a checkpoint stored in its warehouse.
"""
