"""Structured Streaming jobs: each ``start_*`` function starts one query and
returns its ``StreamingQuery``.  Every query takes its own checkpoint folder,
so a restart resumes from committed progress and state."""
