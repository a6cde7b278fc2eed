"""Reading the source exports and preparing their lookups."""
