"""User behaviour analytics on the event log: sessions, retention, conversion and listening paths."""
