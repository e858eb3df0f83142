"""What all layers need from the cluster: a session, scratch space, sizes and concurrent jobs."""
