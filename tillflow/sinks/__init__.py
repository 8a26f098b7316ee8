"""Event sinks: JSON Lines directories and topics."""
