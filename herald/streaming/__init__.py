"""Stream jobs, idempotent per-batch sinks and the delivery worker."""
