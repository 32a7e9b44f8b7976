SELECT DISTINCT title, release_date, genre1, genre2 FROM fact_sheet WHERE release_date > DATE '2000-01-01'
