"""DataFrame operators: each takes input frames and a calendar and returns a frame."""
