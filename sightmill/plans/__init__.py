"""End-to-end batch jobs. Each takes DataFrames and an output folder and writes tables there."""
