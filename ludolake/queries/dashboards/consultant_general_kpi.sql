SELECT DISTINCT title, is_free, developer_type, revenue_reviews FROM fact_sheet
