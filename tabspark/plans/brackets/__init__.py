"""Candidate seeding, knockout brackets and champion flags."""
