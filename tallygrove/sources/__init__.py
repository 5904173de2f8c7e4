"""I/O for input tables, CSV folders, versioned outputs and shared scratch space."""
