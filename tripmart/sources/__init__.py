"""Sources and sinks: landed trip files, the zone seed and the published tables."""
