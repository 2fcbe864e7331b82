"""Jobs: each takes a session and the folder holding the landed tables and stored
collections, and returns the job's result as a DataFrame."""
