"""DataFrame -> DataFrame steps of the discharge extracts and reports."""
