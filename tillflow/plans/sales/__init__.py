"""Sales metrics for dashboards and reports."""
