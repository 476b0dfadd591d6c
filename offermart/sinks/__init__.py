"""Target tables and their write operations. Every write is atomic."""
