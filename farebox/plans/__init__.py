"""End-to-end plans: storage, backfill, monthly load and the reporting jobs."""
