"""Writers for rank results (CSV, tuple text, rank-triple lines), tables and timing records."""
