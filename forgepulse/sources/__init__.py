"""Table storage, schemas and raw input readers."""
