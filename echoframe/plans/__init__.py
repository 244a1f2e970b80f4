"""Survey jobs: each takes a session and the folder of the survey tables and returns a DataFrame."""
