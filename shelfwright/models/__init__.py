"""Models trained on the catalog to impute values missing from supplier data."""
