"""Campaign analysis, recommendations and product search over cleaned DataFrames."""
