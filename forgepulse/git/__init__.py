"""Jobs that transform raw git history into commit rows."""
