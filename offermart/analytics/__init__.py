"""Reports on catalog competition performance, built from the same components as the marts."""
