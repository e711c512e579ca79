"""Structured Streaming jobs over delivered files.

- `first_delivery`: keep the first delivered row of each key across loads.
- `watermarked_monthly_totals`: monthly totals that drop rows arriving later
  than a watermark trailing the latest event seen in earlier batches.
- `incremental_ingest`: load newly landed files into Bronze exactly once.

All three read a file source with a checkpoint and run with
`trigger(availableNow=True)`, so a rerun or a restart after a stop continues
from the last committed batch.
"""
