"""Market analytics on the ingested feeds."""
