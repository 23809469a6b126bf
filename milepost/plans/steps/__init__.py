"""Individual steps of the file-based jobs, exposed for inspecting intermediate results."""
