"""Sources: archived pages, staged tab-separated extracts, JSON job logs
and stored job responses, read as DataFrames."""
