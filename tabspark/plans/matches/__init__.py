"""Jobs over the raw match feed: landing, current state, cleaning and records."""
