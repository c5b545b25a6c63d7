"""Jobs over a warehouse root: each reads its tables, runs the operators and
returns a DataFrame (writing tables where the job is a load or a repair)."""
