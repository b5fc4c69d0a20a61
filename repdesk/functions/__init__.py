"""Column expressions shared by the jobs: money, text normalization, time."""
