"""Squad-table extraction from stored pages."""
