"""Data sources: input tables, directories, the site catalog and the sites themselves."""
