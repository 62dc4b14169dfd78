"""Jobs that read raw tables, write derived tables and run the analyses."""
