"""DataFrame -> DataFrame operators: star tables, quality checks, reports, writers and analyses."""
