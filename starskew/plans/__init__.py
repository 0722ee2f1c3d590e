"""The join specification and the enrichment plans built from it."""
