"""Jobs that compose the operators over a folder of raw tables and publish the results."""
