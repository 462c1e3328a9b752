"""The star schema: facts, dimensions and the conformed views that reports share."""
