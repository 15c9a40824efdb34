"""Animal record jobs: name cleanup, metadata canonicalisation and class profiles."""
