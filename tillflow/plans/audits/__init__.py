"""Data quality audits of the feed, its sources and its timing."""
