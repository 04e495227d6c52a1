"""Reading exports, writing tables and reports, and locating outputs."""
