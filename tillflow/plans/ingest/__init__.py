"""Event reading, validation and publishing."""
