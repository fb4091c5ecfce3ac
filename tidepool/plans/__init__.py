"""Composed jobs. Each ``name(spark, root)`` function reads the stored tables under
``root`` (``<root>/<table>.parquet``) and returns its result as a DataFrame; jobs
that write (streams, sinks) put their output in a fresh folder under the session's
checkpoint folder and return what they read back."""
