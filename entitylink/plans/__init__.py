"""End-to-end matching pipelines, composed from the operators and configured by settings or a JSON request."""
