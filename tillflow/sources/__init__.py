"""Event sources: archived tables, JSON Lines directories, topics and shards."""
