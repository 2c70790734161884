"""Structured Streaming versions of three study jobs: a carrier delay
profile over arriving flight files, four-hour bars over arriving one-hour
bars (event-time watermark), and running phrase totals over arriving
reviews.  Each runs with a checkpoint, so a restarted query resumes where it
stopped without losing or repeating a file."""
