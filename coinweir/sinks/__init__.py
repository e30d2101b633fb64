"""Writers for the lake, warehouse, CSV exports, payload archive and keyed tables."""
