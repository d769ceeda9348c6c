"""Writers for reports and stored tables."""
