"""Column-level helpers: type resolution, date conversion, audit levels."""
