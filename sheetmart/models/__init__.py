"""Statistical models over the monthly panel."""
