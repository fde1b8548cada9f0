"""Jobs: each takes a Spark session and the folder of input tables and returns a DataFrame."""
