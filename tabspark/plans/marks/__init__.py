"""Mark validation and report-card jobs."""
