"""DataFrame operators of the log-bundle analysis, grouped by stage."""
