"""Column expressions shared by the jobs: line splitting and matching, renderings, vertex keys."""
