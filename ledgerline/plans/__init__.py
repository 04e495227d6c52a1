"""End-to-end runs: the batch load, the dashboard summary and ready-to-run jobs."""
