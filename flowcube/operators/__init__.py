"""DataFrame-to-DataFrame operators of the cube build and the dashboard queries."""
