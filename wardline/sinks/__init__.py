"""Writers for the layouts: CSV, fixed-width text and per-year folders."""
