"""Jobs that update stored tables incrementally. Every update is idempotent."""
