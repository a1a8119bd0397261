"""Column expressions shared by the jobs: time parts, decimal rounding and text parsing."""
