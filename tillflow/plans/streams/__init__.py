"""Plans that replay archived input through the streaming jobs."""
