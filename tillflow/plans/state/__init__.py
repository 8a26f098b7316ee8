"""Plans for building and maintaining the current state and its history."""
