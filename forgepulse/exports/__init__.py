"""Jobs that export results as JSON or CSV files for downstream tools."""
