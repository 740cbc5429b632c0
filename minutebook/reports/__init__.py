"""Reports that transform the jobs table or raw inputs into a result DataFrame."""
