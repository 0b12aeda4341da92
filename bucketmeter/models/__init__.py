"""Usage models, fitted across all workspaces at once with aggregations and MLlib."""
