"""Dependency analysis for repositories: source imports, declared requirements and version lag."""
