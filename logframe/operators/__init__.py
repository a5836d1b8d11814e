"""Row-level operators over event and log DataFrames."""
