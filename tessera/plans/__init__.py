"""The reports, as functions from DataFrames to DataFrames. None runs an action."""
