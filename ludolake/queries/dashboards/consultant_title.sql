SELECT DISTINCT title FROM fact_sheet
