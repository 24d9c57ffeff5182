"""Jobs that load and maintain the star schema and its reports."""
