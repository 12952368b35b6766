"""Generic operators with no hazard-specific logic. None concentrates a hot key in a single task."""
