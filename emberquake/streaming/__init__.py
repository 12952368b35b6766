"""Structured Streaming jobs.

The functions here define jobs without starting them. ``run()`` processes the available data and
returns; ``run(every="20 seconds")`` runs until stopped. Each job stores its checkpoints and tables
in the given folder and resumes from them on restart.
"""
