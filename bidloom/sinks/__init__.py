"""Writers for files and database tables."""
