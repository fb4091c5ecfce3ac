"""Stream runner, commit watermark, partition commit and query metrics."""
