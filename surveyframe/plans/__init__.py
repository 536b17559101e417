"""The queries and jobs, each a function of a session and a folder of survey tables."""
