"""Streaming jobs. Each run processes the data that arrived since the previous run, then stops.

Late data is never dropped, and results do not depend on micro-batch boundaries, arrival order or
restarts.
"""
