"""Management reports on workload, backlog and bookkeeping activity."""
