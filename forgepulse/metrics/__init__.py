"""Community health metrics and the catalog for looking them up by name."""
