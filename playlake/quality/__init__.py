"""Data quality reports on source data issues and the effects of cleaning."""
