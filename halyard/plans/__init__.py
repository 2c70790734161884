"""Study jobs: each function takes a session and the folder holding the input
tables and returns the result DataFrame (plans are lazy until an action)."""
