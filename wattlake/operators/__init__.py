"""DataFrame -> DataFrame operators over readings, events and messages."""
