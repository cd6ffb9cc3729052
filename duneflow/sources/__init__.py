"""Reading input tables and writing files."""
