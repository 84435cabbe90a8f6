"""Where rows come from and go to: staging directories, catalog tables, JDBC databases, text files."""
