"""Reading and writing: tables, topics, feeds, archives and job logs."""
