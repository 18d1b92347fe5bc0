"""The analytical models, reports and loads, each a function of DataFrames."""
