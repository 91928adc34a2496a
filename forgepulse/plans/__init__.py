"""End-to-end pipelines that run jobs in table dependency order."""
