"""To-do lists: which companies each staff group should work on first."""
