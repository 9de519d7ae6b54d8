"""Writers for exports and dashboard extracts."""
